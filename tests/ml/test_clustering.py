from tabulark.ml import clustering
from tabulark.ml.clustering import Cluster, fit_clusters


def test_reseeding_does_not_reset_iteration_count(spark, monkeypatch):
    centre_history = []

    def measure_without_converging(points, axes, centres):
        centre_history.append(centres)
        return [Cluster(centre=(0.0,), n_points=1, cost=1.0, mean=(1.0,))]

    monkeypatch.setattr(clustering, "_measure", measure_without_converging)
    fit_clusters(spark.range(9), ["id"], k=3, seed=1, max_iterations=10)
    assert 0 < centre_history.count([(1.0,)]) < 10
