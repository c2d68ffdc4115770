"""Landed API pages: parse, classify, cut each run at its first bad page, unnest items.

A page body is parsed once per pass into a VARIANT (``try_parse_json``),
which keeps items of any JSON type side by side; a typed schema would lose a
whole page of mixed items. Page status, in order of precedence:

* ``http_error``  - the request did not return 200;
* ``unparsable``  - no body, or not one complete JSON document;
* ``no_envelope`` - no ``message`` object holding an ``items`` array;
* ``empty``       - ``message.items`` has no elements;
* ``ok``          - otherwise.

A harvest run reads pages in order and stops at its first page that is not
``ok``, so that page and every later page of the run are not kept.
The per-run cut-off is one row per run; it is checkpointed and joined back
to the pages, broadcast only when its row count is under a bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblioforge.operators.joins import join_small
from biblioforge.session import materialize

OK, HTTP_ERROR, UNPARSABLE, NO_ENVELOPE, EMPTY = "ok", "http_error", "unparsable", "no_envelope", "empty"
PAGE_REJECTS = (HTTP_ERROR, UNPARSABLE, NO_ENVELOPE)
NOT_OBJECT = "not_object"

ITEM_TEXTS_SCHEMA = "struct<message:struct<items:array<string>>>"
AUTHOR_TYPE = "array<struct<given:string,family:string,name:string,sequence:string>>"
DATE_TYPE = "array<array<int>>"


def parse_pages(pages: DataFrame) -> DataFrame:
    """Pages with the parsed document ``doc``, ``items`` (null without an envelope) and ``status``."""
    # The parser stops after one value, so the body is wrapped: text after it, or a second member, then shows.
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = F.try_parse_json(F.concat(F.lit('{"doc":'), "body", F.lit(',"end":1}')))
    members = F.map_keys(F.try_variant_get(wrapped, "$", "map<string,variant>"))
    doc = F.when(members == F.array(F.lit("doc"), F.lit("end")), wrapped)
    parsed = pages.select(
        "file_name", "run_ts", "page_no", "request_offset", "http_status",
        doc.alias("doc"),
        # The same items as compact JSON text in their original key order
        # (VARIANT re-serializes keys sorted); pruned wherever it is unused.
        F.from_json("body", ITEM_TEXTS_SCHEMA).getField("message").getField("items").alias("item_texts"),
    ).withColumn("items", F.try_variant_get("doc", "$.doc.message.items", "array<variant>"))
    status = (
        F.when(F.col("http_status") != 200, HTTP_ERROR)
        .when(F.col("doc").isNull(), UNPARSABLE)
        .when(F.col("items").isNull(), NO_ENVELOPE)
        .when(F.size("items") == 0, EMPTY)
        .otherwise(OK)
    )
    return parsed.withColumn("status", status)


def page_scan(pages: DataFrame) -> DataFrame:
    """Per page: whether the body parsed, whether it has the envelope, and the item count."""
    p = parse_pages(pages)
    return p.select(
        "file_name",
        F.col("doc").isNotNull().alias("parsed"),
        F.col("items").isNotNull().alias("has_envelope"),
        F.size("items").cast("int").alias("item_count"),
    )


def run_cutoffs(statuses: DataFrame) -> DataFrame:
    """One row per run: the first page number that is not ``ok`` (null when all are)."""
    return statuses.groupBy("run_ts").agg(
        F.min(F.when(F.col("status") != OK, F.col("page_no"))).alias("first_bad_page"))


def _kept(page_no: Column, status: Column, first_bad: Column) -> Column:
    return (status == OK) & (first_bad.isNull() | (page_no < first_bad))


def paged_scan(pages: DataFrame, max_broadcast_runs: int = 1_000_000) -> DataFrame:
    """Per page: its status and whether its run kept it (no earlier bad page, itself ``ok``)."""
    return paged_scan_parsed(parse_pages(pages), max_broadcast_runs)


def paged_scan_parsed(parsed: DataFrame, max_broadcast_runs: int = 1_000_000) -> DataFrame:
    """``paged_scan`` over pages already parsed by ``parse_pages``."""
    statuses = parsed.select("file_name", "run_ts", "page_no", "request_offset", "status")
    cutoffs = materialize(run_cutoffs(statuses))
    joined = join_small(statuses, cutoffs, "run_ts", "left", max_broadcast_runs)
    return joined.select(
        "file_name", "run_ts", "page_no", "request_offset", "status",
        _kept(F.col("page_no"), F.col("status"), F.col("first_bad_page")).alias("kept"),
    )


def object_items(parsed: DataFrame) -> DataFrame:
    """The items of parsed pages that are JSON objects, with their 0-based positions."""
    exploded = parsed.select(
        "file_name", "run_ts", "page_no", "item_texts", F.posexplode("items").alias("item_pos", "item"))
    exploded = exploded.withColumn("item_text", F.get(F.col("item_texts"), F.col("item_pos"))).drop("item_texts")
    return exploded.filter(F.substring(F.schema_of_variant("item"), 1, 6) == "OBJECT")


def title_kind(item: Column) -> Column:
    t = F.try_variant_get(item, "$.title", "variant")
    sch = F.schema_of_variant(t)
    return (F.when(t.isNull(), "absent").when(sch.startswith("ARRAY"), "list")
            .when(sch == "STRING", "string").when(sch == "VOID", "null").otherwise("other"))


def items_explode(pages: DataFrame) -> DataFrame:
    """Every JSON-object item of every page with an envelope, with its 0-based position and DOI."""
    items = object_items(parse_pages(pages).filter(F.col("items").isNotNull()))
    return items.select(
        "file_name", F.col("item_pos").cast("int"),
        F.try_variant_get("item", "$.DOI", "string").alias("doi"),
        F.try_variant_get("item", "$.title", "variant").isNotNull().alias("has_title"),
        title_kind(F.col("item")).alias("title_kind"),
    )


def quarantine(pages: DataFrame) -> DataFrame:
    """Rejects: one page-level row for a failed, unparsable or envelope-less page, one row per non-object item."""
    return quarantine_parsed(parse_pages(pages))


def quarantine_parsed(parsed: DataFrame) -> DataFrame:
    """``quarantine`` over pages already parsed by ``parse_pages``."""
    def reject(item_pos, reason):
        return F.struct(item_pos.cast("int").alias("item_pos"), reason.alias("reason"))

    page = F.when(F.col("status").isin(*PAGE_REJECTS), F.array(reject(F.lit(None), F.col("status"))))
    items = F.filter(F.transform("items", lambda item, pos: F.when(
        F.substring(F.schema_of_variant(item), 1, 6) != "OBJECT", reject(pos, F.lit(NOT_OBJECT)))), lambda r: r.isNotNull())
    # Both in one pass, as a second one would parse every page again.
    none = F.array().cast("array<struct<item_pos:int,reason:string>>")
    return parsed.select("file_name", F.explode(F.concat(F.coalesce(page, none), F.coalesce(items, none))).alias("reject")).select(
        "file_name", "reject.item_pos", "reject.reason")


def kept_items(pages: DataFrame, max_broadcast_runs: int = 1_000_000) -> DataFrame:
    """Object items of the pages each run kept: file_name, run_ts, page_no, item_pos, item (variant)."""
    return kept_items_parsed(parse_pages(pages), max_broadcast_runs)


def kept_items_parsed(parsed: DataFrame, max_broadcast_runs: int = 1_000_000) -> DataFrame:
    """``kept_items`` over pages already parsed by ``parse_pages``."""
    cutoffs = materialize(run_cutoffs(parsed.select("run_ts", "page_no", "status")))
    kept_pages = join_small(parsed, cutoffs, "run_ts", "left", max_broadcast_runs).filter(
        _kept(F.col("page_no"), F.col("status"), F.col("first_bad_page")))
    return object_items(kept_pages).select(
        "file_name", "run_ts", "page_no", F.col("item_pos").cast("int"), "item", "item_text")


def extract_items(pages: DataFrame, max_broadcast_runs: int = 1_000_000) -> DataFrame:
    """Work items of kept pages with the DOI as given and the item re-serialized as compact JSON."""
    return items_json(kept_items(pages, max_broadcast_runs))


def items_json(items: DataFrame) -> DataFrame:
    """Kept items as (file_name, run_ts, page_no, item_pos, doi, item_json)."""
    return items.select(
        "file_name", "run_ts", "page_no", "item_pos",
        F.try_variant_get("item", "$.DOI", "string").alias("doi"),
        F.coalesce(F.col("item_text"), F.to_json("item")).alias("item_json"),
    )


def _text_list(item: Column, key: str) -> Column:
    """A list-or-string field as a list of strings (a plain string becomes a one-element list)."""
    v = F.try_variant_get(item, f"$['{key}']", "variant")
    sch = F.schema_of_variant(v)
    return (F.when(sch.startswith("ARRAY"), F.try_variant_get(item, f"$['{key}']", "array<string>"))
            .when(sch == "STRING", F.array(F.try_variant_get(item, f"$['{key}']", "string"))))


def _date_struct(item: Column, key: str) -> Column:
    return F.struct(F.try_variant_get(item, f"$['{key}']['date-parts']", DATE_TYPE).alias("date_parts"))


def items_to_records(items: DataFrame, keys: tuple[str, ...] = ("run_ts", "page_no", "item_pos")) -> DataFrame:
    """Typed work records (the ``work_records`` shape) from variant items; ``keys`` stay as they are."""
    it = F.col("item")
    return items.select(
        *keys,
        F.try_variant_get(it, "$.DOI", "string").alias("doi"),
        _text_list(it, "title").alias("title"),
        _text_list(it, "container-title").alias("container_title"),
        F.try_variant_get(it, "$.publisher", "string").alias("publisher"),
        F.try_variant_get(it, "$.volume", "string").alias("volume"),
        F.try_variant_get(it, "$.issue", "string").alias("issue"),
        F.try_variant_get(it, "$.page", "string").alias("page"),
        F.try_variant_get(it, "$['reference-count']", "int").alias("reference_count"),
        F.try_variant_get(it, "$['is-referenced-by-count']", "int").alias("is_referenced_by_count"),
        F.try_variant_get(it, "$.author", AUTHOR_TYPE).alias("author"),
        _date_struct(it, "issued").alias("issued"),
        _date_struct(it, "published").alias("published"),
        _date_struct(it, "published-print").alias("published_print"),
        _date_struct(it, "published-online").alias("published_online"),
        F.try_variant_get(it, "$.type", "string").alias("work_type"),
    )
