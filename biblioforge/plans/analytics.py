"""Rebuild the staging views and marts from the works table, and check them.

``build_models`` wires every model as a lazy DataFrame in dependency order;
``analytics_build`` materializes them, writing the publication dimension and
authorships once and reading every later mart from the written copies, so
the works table is scanned once per rebuild rather than once per mart.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioforge.operators import authors as author_ops
from biblioforge.operators import checks, marts, staging, topics
from biblioforge.operators.checks import NOT_NULL, RANGE, RELATIONSHIP, UNIQUE, VALUES, Check
from biblioforge.session import written
from biblioforge.sources.catalogue import publish_models


def build_models(works: DataFrame, as_of: dt.date, dim: DataFrame | None = None,
                 stg: DataFrame | None = None, collaborations: DataFrame | None = None) -> dict[str, DataFrame]:
    """All staging views and marts as lazy DataFrames, keyed by model name; those given aren't computed again."""
    stg = stg if stg is not None else staging.stg_publications(works)
    dim = dim if dim is not None else marts.dim_publications(stg, as_of)
    authorships = author_ops.authorships(stg)
    if collaborations is None:
        collaborations = author_ops.repeated_collaborations(author_ops.coauthor_pairs(stg))
    return {
        "works": works,
        "stg_publications": stg,
        "stg_authors": staging.stg_authors(stg),
        "dim_publications": dim,
        "dim_authors": author_ops.dim_authors(authorships),
        "citations_by_year": marts.citations_by_year(dim, as_of),
        "citations_by_journal": marts.citations_by_journal(dim),
        "citations_by_publisher": marts.citations_by_publisher(dim),
        "citation_patterns": marts.citation_patterns(dim),
        "collaboration_network": author_ops.strongest_first(collaborations),
        "quality_assessment": marts.quality_assessment(dim),
        "research_topics": topics.research_topics(topics.title_terms(dim)),
        "temporal_trends": marts.temporal_trends(dim),
    }


# The declared checks: model, column, kind and bounds.
DECLARED_CHECKS = (
    Check("works", "id", UNIQUE),
    Check("works", "id", NOT_NULL),
    Check("works", "doi", UNIQUE, where="v <> ''"),
    Check("works", "is_referenced_by_count", RANGE, low=0),
    Check("works", "reference_count", RANGE, low=0),
    Check("stg_publications", "id", UNIQUE),
    Check("stg_publications", "id", NOT_NULL),
    Check("stg_publications", "title", NOT_NULL),
    Check("stg_publications", "published_date", NOT_NULL),
    Check("stg_publications", "doi", UNIQUE, where="v <> ''"),
    Check("stg_publications", "published_year", NOT_NULL),
    Check("stg_publications", "published_year", VALUES, low=1900, high=2029),
    Check("stg_publications", "is_referenced_by_count", NOT_NULL),
    Check("stg_publications", "is_referenced_by_count", RANGE, low=0),
    Check("stg_publications", "reference_count", NOT_NULL),
    Check("stg_publications", "reference_count", RANGE, low=0),
    Check("stg_authors", "publication_id", NOT_NULL),
    Check("stg_authors", "publication_id", RELATIONSHIP, parent="stg_publications", parent_column="id"),
    Check("stg_authors", "author_name", NOT_NULL),
    Check("stg_authors", "author_position", NOT_NULL),
    Check("stg_authors", "author_position", RANGE, low=1),
    Check("dim_publications", "id", UNIQUE),
    Check("dim_publications", "id", NOT_NULL),
    Check("dim_publications", "citation_impact_score", NOT_NULL),
    Check("dim_publications", "citation_impact_score", RANGE, low=0),
    Check("dim_publications", "data_quality_score", NOT_NULL),
    Check("dim_publications", "data_quality_score", RANGE, low=0, high=1),
    Check("dim_authors", "author_id", UNIQUE),
    Check("dim_authors", "author_id", NOT_NULL),
    Check("dim_authors", "total_publications", RANGE, low=1),
    Check("dim_authors", "total_citations", RANGE, low=0),
    Check("citations_by_year", "published_year", UNIQUE),
    Check("citations_by_year", "citation_rate", RANGE, low=0, high=1),
    Check("citations_by_journal", "journal", UNIQUE),
    Check("citations_by_journal", "total_publications", RANGE, low=5),
    Check("citations_by_journal", "journal_impact_score", RANGE, low=0, high=100),
    Check("citations_by_publisher", "publisher", UNIQUE),
    Check("citations_by_publisher", "total_publications", RANGE, low=10),
    Check("citations_by_publisher", "publication_market_share", RANGE, low=0, high=1),
)

# Not-null columns of the works table and staged models, as the standalone check reports them.
NOT_NULL_COLUMNS = (
    ("works", ("id",)),
    ("stg_publications", ("id", "title", "published_date", "published_year", "is_referenced_by_count",
                          "reference_count")),
    ("stg_authors", ("publication_id", "author_name", "author_position")),
    ("dim_publications", ("id", "citation_impact_score", "data_quality_score")),
)
# Unique columns: model, column and the row filter applied first.
UNIQUE_COLUMNS = (
    ("works", "id", None), ("works", "doi", "v <> ''"), ("stg_publications", "id", None),
    ("stg_publications", "doi", "v <> ''"), ("dim_publications", "id", None),
)
# Inclusive ranges: model, then (column, low, high).
RANGE_COLUMNS = (
    ("works", (("is_referenced_by_count", 0, None), ("reference_count", 0, None))),
    ("stg_publications", (("is_referenced_by_count", 0, None), ("reference_count", 0, None))),
    ("stg_authors", (("author_position", 1, None),)),
    ("dim_publications", (("citation_impact_score", 0, None), ("data_quality_score", 0, 1))),
)
ACCEPTED_YEARS = (1900, 2029)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(models: dict[str, DataFrame]) -> DataFrame:
    return _union([checks.null_counts(models[m], m, list(cols)) for m, cols in NOT_NULL_COLUMNS])


def check_unique(models: dict[str, DataFrame]) -> DataFrame:
    return _union([checks.repeated_values(models[m], m, c, F.expr(w) if w else None)
                   for m, c, w in UNIQUE_COLUMNS])


def check_range(models: dict[str, DataFrame]) -> DataFrame:
    return _union([checks.range_counts(models[m], m, list(b)) for m, b in RANGE_COLUMNS])


def check_values(models: dict[str, DataFrame]) -> DataFrame:
    return checks.values_outside(models["stg_publications"], "published_year", *ACCEPTED_YEARS)


def check_relationship(models: dict[str, DataFrame]) -> DataFrame:
    return checks.orphans(models["stg_authors"], "publication_id", models["stg_publications"], "id")


def quality_report(works: DataFrame, as_of: dt.date, declared=DECLARED_CHECKS) -> DataFrame:
    """Failing rows per declared check over the works and every model built from them.

    A uniqueness or relationship check reads its model again. So the models
    with such checks are written first, with no more than their checked
    columns, and are computed once however many checks they have.
    """
    stg = written(staging.stg_publications(works), "staged-works")
    dim = written(marts.dim_publications(stg, as_of), "publication-dimension")
    models = build_models(works, as_of, dim=dim, stg=stg)
    again = {c.model for c in declared if c.kind in (UNIQUE, RELATIONSHIP)}
    for name in sorted(again & models.keys() - {"works", "stg_publications", "dim_publications"}):
        checked = {c.column for c in declared if c.model == name} | {c.parent_column for c in declared if c.parent == name}
        columns = [c for c in models[name].columns if c in checked]
        if columns:
            models[name] = written(models[name].select(*columns), f"checked-{name}")
    return checks.run_checks(models, list(declared))


def analytics_build(works: DataFrame, out_root: str, as_of: dt.date, schema: str | None = None) -> DataFrame:
    """Write every staging model and mart under ``out_root``; one row per model with its row count.

    The staged works and the dimension are written first and read back, so
    later marts start from Parquet instead of recomputing the staging.
    ``out_root`` must not exist yet: each rebuild goes to a new folder, and
    readers switch to it once it is complete, so no published model is
    ever overwritten in place. With a ``schema``, the models' names in that
    part of the catalogue lead to the new folder once every model is written.
    """
    spark = works.sparkSession
    stg_path = os.path.join(out_root, "stg_publications")
    staging.stg_publications(works).write.parquet(stg_path)
    stg = spark.read.parquet(stg_path)
    dim_path = os.path.join(out_root, "dim_publications")
    marts.dim_publications(stg, as_of).write.parquet(dim_path)
    dim = spark.read.parquet(dim_path)
    collaborations = written(author_ops.repeated_collaborations(author_ops.coauthor_pairs(stg)), "collaborations")
    models = build_models(works, as_of, dim=dim, stg=stg, collaborations=collaborations)
    folders = {}
    for name, df in models.items():
        if name in ("works", "stg_publications", "dim_publications"):
            continue
        df.write.parquet(os.path.join(out_root, name))
    for name in models:
        if name == "works":
            continue
        folders[name] = os.path.join(out_root, name)
    if schema:
        publish_models(spark, schema, folders)
    counts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("model"), F.lit(path).alias("path"), "rows")
              for name, path in folders.items()]
    return _union(counts)
