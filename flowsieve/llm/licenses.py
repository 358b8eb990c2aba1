"""License detection by canonical digest, using only Spark SQL functions.

Text is normalized to ignore case, punctuation, whitespace, list numbers, copyright lines and spelling
variants. Its SHA-256 is then looked up among the digests of known license texts, which are normalized
the same way. Matching is exact after normalization, so changing a word prevents a match.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.numbers import collection_literal
from flowsieve.llm.license_texts import LONG_LICENSES, iter_catalog_texts
from flowsieve.operators.joins import lookup_join
from flowsieve.workspace import stage

WHOLE_TEXT, PASSAGE = "text", "passage"

# Ordered from most to least restrictive.
CATEGORIES = "proprietary non-commercial no-derivatives copyleft weak-copyleft permissive public-domain".split()

# Spelling variant -> canonical form. Applied after spaces and hyphens are removed.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "isation": "ization",
    "judgement": "judgment",
    "licenc": "licens",
    "merchantibility": "merchantability",
    "programme": "program",
    "recognis": "recogniz",
    "version": "v",
    "whilst": "while",
}

# Matches equivalent opening phrases of a license notice, also after spaces are removed.
NOTICE_PREFIX = (
    "^(?:this(?:article|code|content|dataset|document|file|library|program|project|software|work)is)?"
    "(?:available|distributed|licensed|provided|published|released)under(?:thetermsof)?(?:the|a(?=creative|cc))?"
)

LINE_START = r"(?md)^[^\p{L}\p{N}\n©(]*+"
COPYRIGHT = r"(?:copyright\h*+:?\h*+(?:\(c\)|©|\d{4}|[\[<{])|©|\(c\)\h*+\d{4})"
LIST_NUMBER = r"\(?(?:\d{1,2}|[a-h])[.)]\h"
# Strip copyright lines but keep a trailing "all rights reserved", which is itself a license notice.
IGNORED_PATTERN = (
    rf"{LINE_START}(?:{COPYRIGHT}.*?(?=all rights reserved|$)|{LIST_NUMBER})"
)


def _normalize_lines(text: Column) -> Column:
    """Normalize text to lowercase letters and digits, preserving line breaks."""
    lines = F.replace(
        F.replace(F.lower(text), F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )
    cleaned_text = F.replace(
        F.regexp_replace(lines, IGNORED_PATTERN, ""), F.lit(" & "), F.lit(" and ")
    )
    return F.regexp_replace(cleaned_text, r"[^\p{L}\p{N}\n]++", "")


def _digest(normalized_text: Column) -> Column:
    def apply_replacement(text: Column, replacement: tuple[str, str]) -> Column:
        return F.replace(text, *map(F.lit, replacement))

    canonical_text = reduce(
        apply_replacement, [("\n", ""), *EQUIVALENT_SPELLINGS.items()], normalized_text
    )
    return F.sha2(F.regexp_replace(canonical_text, NOTICE_PREFIX, "licensedunder"), 256)


def canonical_digest(text: Column) -> Column:
    """Return the hex SHA-256 of a text's canonical form, treating null as an empty string."""
    return _digest(_normalize_lines(F.coalesce(text, F.lit(""))))


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalog as rows of ``license``, ``category`` and either ``text`` or its canonical ``digest``.

    Union with custom entries to extend it. The ``digest`` column is optional in a text-only catalog.
    """
    rows = [(*entry, None) for entry in iter_catalog_texts()] + [
        (*metadata, None, digest) for *metadata, digest in LONG_LICENSES
    ]
    entries_df = spark.range(1, numPartitions=1).select(
        F.explode(collection_literal(rows, "array<array<string>>"))
    )
    return entries_df.selectExpr(
        "col[0] AS license", "col[1] AS category", "col[2] AS text", "col[3] AS digest"
    )


def _build_digest_table(catalog: DataFrame) -> DataFrame:
    """Deduplicate the catalog by digest, keeping the most restrictive license."""
    rank = F.coalesce(
        F.array_position(F.lit(CATEGORIES), F.col("category")), F.lit(0)
    ).alias("rank")
    digest_cols = ["digest"] if "digest" in catalog.columns else []
    by_digest = catalog.groupBy(
        F.coalesce(*digest_cols, canonical_digest(F.col("text"))).alias("digest")
    )
    lookup_df = stage(
        by_digest.agg(F.min(F.struct(rank, "license", "category")).alias("entry")),
        "license-digests",
    )
    return lookup_df.where(F.col("digest") != canonical_digest(F.lit("")))


def _match_text_units(docs: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """Return a row for each document's full text, plus one for each paragraph or line that matches the catalog."""
    normalized_df = docs.select(
        "doc_id", _normalize_lines(F.coalesce("text", F.lit(""))).alias("lines")
    )
    passages = F.array_union(F.split("lines", "\n"), F.split("lines", "\n\n"))
    units_df = normalized_df.select(
        "doc_id",
        F.posexplode(F.array_union(F.array("lines"), passages)).alias("at", "unit"),
    )
    scope = F.when(F.col("at") == 0, WHOLE_TEXT).otherwise(PASSAGE)
    digests_df = units_df.select(
        "doc_id", scope.alias("scope"), _digest(F.col("unit")).alias("digest")
    )
    lookup_df = _build_digest_table(
        known_licenses(docs.sparkSession) if catalog is None else catalog
    )
    return lookup_join(digests_df, lookup_df, ["digest"]).where(
        (F.col("scope") == WHOLE_TEXT) | F.col("entry").isNotNull()
    )


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return one row per ``doc_id`` with the licenses that match its full text, a paragraph or a line.

    ``licenses`` lists the matches, most restrictive first and then by name; ``license`` and ``category``
    describe the first match. ``scope`` is 'text' if the full text is a known license, in which case
    passage matches are ignored, and 'passage' otherwise. ``digest`` is the full-text digest.

    If nothing matches, as with null or empty texts, ``licenses`` is empty and the other match columns are
    null. Rows with the same ID (including null) are treated as one document and report their minimum
    digest. Other input columns are dropped. Texts are never shuffled, and passage digests are shuffled
    for the join only if the catalog is too large to broadcast.
    """
    is_whole_text = F.col("scope") == WHOLE_TEXT
    matches_df = (
        _match_text_units(docs, catalog)
        .groupBy("doc_id")
        .agg(
            F.collect_set(F.when(is_whole_text, F.col("entry"))).alias("entire"),
            F.collect_set("entry").alias("anywhere"),
            F.min(F.when(is_whole_text, F.col("digest"))).alias("digest"),
            F.bool_and(~is_whole_text | F.col("entry").isNotNull()).alias("is_license"),
        )
    )
    entries = F.sort_array(
        F.when(F.col("is_license"), F.col("entire")).otherwise(F.col("anywhere"))
    )
    return matches_df.select(
        "doc_id",
        F.get(entries, 0)["license"].alias("license"),
        F.get(entries, 0)["category"].alias("category"),
        F.array_distinct(entries["license"]).alias("licenses"),
        F.when(F.col("is_license"), WHOLE_TEXT)
        .when(F.size("anywhere") > 0, PASSAGE)
        .alias("scope"),
        "digest",
    )
