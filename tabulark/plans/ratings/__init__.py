"""Jobs for user-item ratings, including matrix factorisation and neighbourhood recommenders."""
