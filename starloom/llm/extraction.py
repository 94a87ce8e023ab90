"""Extract the main text of web pages using wrapper induction over all pages of each host.

Pages are reduced to outlines, and exact per-host counts of their paths and texts identify the template candidates.
Each task merges its outlines into partial wrappers. These are then merged in two stages, the first of which is salted
to spread large hosts across many tasks. Finally, each page is aligned with its host's merged wrapper.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    size,
    xxhash64,
)

from starloom.llm.markup import parse_html
from starloom.llm.tasks import (
    Columns,
    with_arrow_columns,
    map_partition_chunks,
    map_chunks,
    save,
    unused_column_name,
    sanitize_text,
)
from starloom.llm.wrappers import (
    Slot,
    build_template,
    features,
    extract_main_blocks,
    mark_common,
    merge_wrappers,
)
from starloom.operators.joins import lookup_join

_TASKS_PER_HOST = 256
_MAX_BROADCAST_BYTES = 16 << 20


def extract_host(url: Column) -> Column:
    """Return the lowercased host of a URL, or null if it has none."""
    return nullif(
        lower(regexp_extract(url, r"^\s*(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:\s]*)", 1)),
        lit(""),
    )


def induce_wrappers(
    pages: DataFrame, max_broadcast_bytes: int = _MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return `host` and `wrapper` (JSON) for each host with at least two `pages` (url, html), ignoring nulls."""
    valid_pages = (
        pages.select(extract_host(col("url")).alias("host"), "html")
        .dropna()
        .withColumn("html", sanitize_text("html"))
    )
    outlines = save(
        map_chunks(valid_pages, _outline_pages, "host string, outline string", 4 << 20),
        "outlines",
    )
    joined_df = lookup_join(
        outlines,
        _find_common_features(outlines, max_broadcast_bytes),
        ["host"],
        "inner",
    )
    schema = "host string, wrapper string"
    partial_wrappers = map_chunks(joined_df, _build_partial_wrappers, schema)
    salted_df = partial_wrappers.repartition(
        "host", pmod(xxhash64("wrapper"), lit(_TASKS_PER_HOST))
    )
    partial_wrappers = map_partition_chunks(
        salted_df.sortWithinPartitions("host", "wrapper"),
        partial(_merge_host_wrappers, False),
        schema,
    )
    by_host_df = partial_wrappers.repartition("host").sortWithinPartitions(
        "host", "wrapper"
    )
    return save(
        map_partition_chunks(by_host_df, partial(_merge_host_wrappers, True), schema),
        "wrappers",
    )


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    max_broadcast_bytes: int = _MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add a `text` column with each page's full main content, stripped of template, boilerplate and markup.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are separated by
    a blank line. `wrappers` are induced from the pages if not provided. They are broadcast if they fit within
    `max_broadcast_bytes`; otherwise pages are shuffled by host, and adaptive query execution splits skewed hosts.

    Pages without a host or wrapper are extracted using only their own structure. Null or empty html gives an empty
    text. Ties between regions go to the first. Duplicate rows get the same text, and empty input gives empty output.
    An existing `text` column is overwritten; other columns are preserved.
    """
    wrappers = (
        induce_wrappers(pages, max_broadcast_bytes) if wrappers is None else wrappers
    ).select("host", "wrapper")
    host_col = unused_column_name(pages, "_host")
    wrapper_col = unused_column_name(pages, "_wrapper")
    lookup_df = _with_join_hint(
        wrappers, octet_length("wrapper"), max_broadcast_bytes
    ).toDF(host_col, wrapper_col)
    joined_df = lookup_join(
        pages.withColumn(host_col, extract_host(col("url"))), lookup_df, [host_col]
    )
    return with_arrow_columns(
        joined_df,
        _extract_page_texts,
        "text string",
        sanitize_text("html"),
        wrapper_col,
    ).drop(host_col, wrapper_col)


def _find_common_features(outlines: DataFrame, max_broadcast_bytes: int) -> DataFrame:
    """For each `host` with at least two pages, collect the features on more than half of them into `common`."""
    page_counts = (
        outlines.groupBy("host").agg(count("*").alias("pages")).filter(col("pages") > 1)
    )
    features_df = with_arrow_columns(
        outlines, _list_features, "features array<long>", "outline"
    )
    feature_counts = (
        features_df.select("host", explode("features").alias("feature"))
        .groupBy("host", "feature")
        .count()
    )
    shared_df = lookup_join(
        feature_counts.filter(col("count") > 1),
        _with_join_hint(page_counts, lit(8), max_broadcast_bytes),
        ["host"],
    )
    common_df = (
        shared_df.filter(2 * col("count") > col("pages"))
        .groupBy("host")
        .agg(collect_list("feature"))
    )
    return _with_join_hint(
        save(common_df.toDF("host", "common"), "features"),
        8 * size("common"),
        max_broadcast_bytes,
    )


def _with_join_hint(
    hosts: DataFrame, value_bytes: Column, max_broadcast_bytes: int
) -> DataFrame:
    total_bytes = hosts.agg(F.sum(octet_length("host") + value_bytes)).first()[0] or 0
    return (
        broadcast(hosts) if total_bytes <= max_broadcast_bytes else hosts.hint("merge")
    )


def _outline_pages(hosts: pa.Array, pages: pa.Array) -> Columns:
    unique_pages = dict.fromkeys(zip(hosts.to_pylist(), pages.to_pylist()))
    return {
        "host": [host for host, _ in unique_pages],
        "outline": [Slot.of(parse_html(html)).dumps() for _, html in unique_pages],
    }


def _list_features(outlines: pa.Array) -> Columns:
    """Return each outline's features as signed integers, since Spark has no unsigned types."""
    feature_sets = (features(Slot.loads(outline)) for outline in outlines.to_pylist())
    return {
        "features": [
            np.fromiter(feature_set, np.uint64).view(np.int64)
            for feature_set in feature_sets
        ]
    }


def _build_partial_wrappers(
    hosts: pa.Array, outlines: pa.Array, common: pa.Array
) -> Columns:
    wrappers: dict[str, Slot] = {}
    common_by_host: dict[str, set[int]] = {}
    for row, (host, outline) in enumerate(zip(hosts.to_pylist(), outlines.to_pylist())):
        if host not in common_by_host:
            common_by_host[host] = set(
                common[row].values.to_numpy().view(np.uint64).tolist()
            )
        page_wrapper = mark_common(Slot.loads(outline), common_by_host[host])
        wrappers[host] = (
            merge_wrappers(wrappers[host], page_wrapper)
            if host in wrappers
            else page_wrapper
        )
    return {
        "host": list(wrappers),
        "wrapper": [wrapper.dumps() for wrapper in wrappers.values()],
    }


def _merge_host_wrappers(
    is_final: bool, pieces: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    """Merge each host's partial wrappers in one streaming pass. The input must be sorted by host."""
    rows = (
        row
        for chunk in pieces
        for row in zip(chunk["host"].to_pylist(), chunk["wrapper"].to_pylist())
    )

    def merge_by_host() -> Iterator[tuple[str, str]]:
        for host, host_rows in groupby(rows, itemgetter(0)):
            wrapper = reduce(
                merge_wrappers,
                (Slot.loads(wrapper_json) for _, wrapper_json in host_rows),
            )
            if not is_final:
                yield host, wrapper.dumps()
            elif wrapper.count > 1:
                yield host, build_template(wrapper).dumps()

    merged_rows = merge_by_host()
    while batch := list(islice(merged_rows, 500)):
        yield dict(zip(("host", "wrapper"), zip(*batch)))


def _extract_page_texts(pages: pa.Array, wrappers: pa.Array) -> Columns:
    wrappers = wrappers.dictionary_encode(null_encoding="encode")
    templates = [
        wrapper and Slot.loads(wrapper) for wrapper in wrappers.dictionary.to_pylist()
    ]
    rows = zip(pages.to_pylist(), wrappers.indices.to_pylist())
    return {
        "text": [
            "\n\n".join(extract_main_blocks(parse_html(html), templates[template_idx]))
            for html, template_idx in rows
        ]
    }
