"""Licence detection by hashing normalized text, in pure Spark SQL.

Documents and known licences are normalized to the same canonical form and joined on their digests.
Each paragraph and line is looked up as well as the full text, to detect headers and one-line
notices embedded in other documents. Matching is exact: a single changed word prevents a match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from tabulark.functions.columns import column
from tabulark.llm.licence_catalogue import LICENCE_CATEGORIES, iter_known_texts
from tabulark.sources.literal import from_rows
from tabulark.storage import materialize

# Require a year, copyright symbol or placeholder to distinguish copyright lines from wrapped
# licence text starting with "copyright". A following "all rights reserved" line is matched too.
_LINE_PREFIX = r"[^\p{L}\p{N}\n(©]*+"
_COPYRIGHT_LINE = (
    r"(?:copyright\b[^\n]{0,80}?(?:\d{4}|\(c\)|©|[<\[{]y)|\(c\) *\d{4}|©)[^\n]*+"
    rf"(?:\n{_LINE_PREFIX}all rights reserved\W*?(?=\n|$))?"
)
_LIST_MARKER = r"\(?(?:\d{1,2}|[a-h]|i{2,3})[.)][ \t]"

# Pairs of (canonical spelling, variant pattern), applied in order to lowercase text with
# punctuation removed.
_EQUIVALENT_SPELLINGS = (
    ("license", "licence"),
    ("licensed", "licenced"),
    ("licenses", "licences"),
    ("sublicense", "sublicence"),
    ("acknowledgment", "acknowledgement"),
    ("authorized", "authorised"),
    ("organization", "organisation"),
    ("recognize", "recognise"),
    ("program", "programme"),
    ("while", "whilst"),
    ("noderivatives", "noderivs"),
    ("http", "https"),
    ("copyright holder", r"copyright\s++owner"),
    ("copyright holders", r"copyright\s++owners"),
    (
        "licensed under",
        r"(?:released|distributed|published|provided|available)\s++under",
    ),
    (
        "licensed under",
        r"this\s++(?:work|project|software|program|library|code|file|page|text|content)\s++is"
        r"\s++licensed\s++under",
    ),
    ("licensed under", r"licensed\s++under\s++(?:the\s++terms\s++of\s++)?(?:the|an?)"),
)
# "Version 2.0", "v. 2" and "v2" all become "2".
_VERSION_NOISE = r" (?:version\s++(?=\d)|v\s*+(?=\d)|(?<=\d )0(?= ))"


def default_catalogue(spark: SparkSession) -> DataFrame:
    """Return common open source and Creative Commons licences.

    The columns are ``licence``, ``terms`` and ``text``.
    """
    return from_rows(
        spark, iter_known_texts(), "licence string, terms string, text string"
    )


def scan_licences(
    documents: DataFrame,
    catalogue: DataFrame | None = None,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Detect known licences in each document.

    Matching ignores case, whitespace, punctuation, list markers, copyright lines and spelling
    variants. Null text is treated as empty and matches nothing. Rows are deduplicated by key and
    text, and only those two columns are read.

    Args:
        catalogue: Licences with the same schema as ``default_catalogue``. Broadcast only if its
            measured size is small enough.

    Returns:
        The key, ``canonical_sha256`` of the full text, ``is_licence_text`` (whether the full text
        matches a catalogue entry), the sorted ``licences`` found anywhere in it, and their most
        restrictive ``terms``, or null if there are none. A full-text match takes precedence over
        any sample notices quoted within it.
    """
    catalogue = (
        default_catalogue(documents.sparkSession) if catalogue is None else catalogue
    )
    catalogue_digests = materialize(
        _with_canonical_text(catalogue.select("licence", "terms", "text"))
        .filter(col("canonical").rlike("[^\n]"))
        .select("licence", "terms", _digest(col("canonical")).alias("digest"))
        .distinct()
    )
    texts = documents.select(
        column(key).alias("key"),
        xxhash64(column(text)).alias("variant"),
        column(text).alias("text"),
    )
    canonical = col("canonical")
    paragraphs = when(canonical.contains("\n\n"), split(canonical, "\n\n")).otherwise(
        array()
    )
    parts = array_remove(concat(paragraphs, split(canonical, "\n")), "")
    segments = _with_canonical_text(texts).select(
        "key",
        "variant",
        posexplode(concat(array(canonical), parts)).alias("place", "unit"),
    )
    segment_digests = segments.select(
        "key",
        "variant",
        (col("place") == 0).alias("entire"),
        _digest(col("unit")).alias("digest"),
    )
    is_full_text = col("entire")
    is_match = col("licence").isNotNull()
    # Unknown categories from a custom catalogue rank as the most restrictive.
    permissiveness = array_position(
        lit(list(reversed(LICENCE_CATEGORIES))), col("terms")
    )
    strictest = F.max(
        when(col("terms").isNotNull(), struct(is_full_text, -permissiveness, "terms"))
    )
    is_licence_text = bool_or(is_full_text & is_match)
    full_text_licences = collect_set(when(is_full_text, col("licence")))
    licences = when(is_licence_text, full_text_licences).otherwise(
        collect_set("licence")
    )
    return (
        segment_digests.join(catalogue_digests, "digest", "left")
        .filter(is_full_text | is_match)
        .groupBy("key", "variant")
        .agg(
            F.max(when(is_full_text, col("digest"))).alias("canonical_sha256"),
            is_licence_text.alias("is_licence_text"),
            sort_array(licences).alias("licences"),
            strictest["terms"].alias("terms"),
        )
        .drop("variant")
        .withColumnRenamed("key", key)
    )


def _with_canonical_text(df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``canonical``, normalized to only letters, digits and line breaks."""
    lines = concat(lit("\n"), lower(coalesce("text", lit(""))), lit("\n"))
    stripped = regexp_replace(
        lines, rf"\n{_LINE_PREFIX}(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})", "\n"
    )
    expanded = replace(stripped, lit("&"), lit(" and "))
    # From here on, every word has a space on both sides.
    unpunctuated = regexp_replace(expanded, r"[^a-z \n\p{L}\p{N}]++", " ")
    padded_df = df.withColumn("words", replace(unpunctuated, lit("\n"), lit(" \n ")))

    words = col("words")
    rules = [
        (f" (?:{variants})(?= )", f" {word}")
        for word, variants in _EQUIVALENT_SPELLINGS
    ]
    replaced = reduce(lambda text, rule: regexp_replace(text, *rule), rules, words)
    variant_pattern = "|".join(variants for _, variants in _EQUIVALENT_SPELLINGS)
    # A single regex pre-check lets most texts skip the per-rule replacements.
    normalized = when(words.rlike(f" (?:{variant_pattern})"), replaced).otherwise(words)
    canonical = replace(
        regexp_replace(normalized, _VERSION_NOISE, " "), lit(" "), lit("")
    )
    return padded_df.withColumn("canonical", canonical).drop("text", "words")


def _digest(canonical: Column) -> Column:
    return sha2(replace(canonical, lit("\n"), lit("")), 256)
