"""Extract the main text of web pages by removing boilerplate that repeats within each host.

The token streams of a host's pages are concatenated, a suffix array finds long substrings shared by distinct pages,
and the blocks covered by those substrings are removed. Blocks that the markup identifies as menus, adverts or
comments are also removed, whether or not they repeat.

Large hosts are hash-partitioned into shards of bounded size, each with its own suffix array, and page counts are
summed by host and passage. Most passages are unique, so counts are first aggregated by a short hash prefix. This
prefilter can only overcount, so it has no false negatives, and only the remaining candidates are counted exactly by
full hash. The result does not depend on the sharding. Pages are shuffled once, compressed and stripped of markup.
"""

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_distinct,
    least,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    xxhash64,
)

from pulseloom.llm.expressions import null_to_empty
from pulseloom.llm.host_streams import HostTokenStreams, BoilerplateThresholds
from pulseloom.llm.html_blocks import parse_blocks
from pulseloom.llm.passage_counts import (
    COUNT_SCHEMA_DDL,
    aggregate_host_counts,
    pack_counts,
    unpack_counts,
)
from pulseloom.llm.tasks import MEGABYTE, map_batches, sanitize_text, chunk_text_batch
from pulseloom.plans.scratch import materialize
from pulseloom.plans.skew import join_lookup

_SHARD_KEY = ["host", "shard"]
_BLOCK_TYPE = pa.struct(
    {
        "tag": pa.string(),
        "text": pa.string(),
        "zone": pa.int8(),
        "container": pa.int32(),
    }
)
# Extra hash prefix bits, beyond those needed to index every byte of the host, to keep collisions rare.
_SPARE_PREFIX_BITS = 3


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host name, or an empty string if ``url`` is null or has no host."""
    return lower(
        regexp_extract(
            null_to_empty(url),
            r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)",
            1,
        )
    )


def _parse_html_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batch(batch, MEGABYTE):
        json_pages = (
            json.dumps(list(zip(*parse_blocks(html))), ensure_ascii=False)
            for html in chunk["text"].to_pylist()
        )
        blocks = pa.array(
            [zlib.compress(page.encode()) for page in json_pages], pa.binary()
        )
        yield chunk.drop_columns("text").append_column("blocks", blocks)


def _build_token_streams(shard: pa.Table, passage_length: int) -> HostTokenStreams:
    blocks = [
        list(zip(*json.loads(zlib.decompress(page))))
        for page in shard["blocks"].to_pylist()
    ]
    pages = pa.table(
        {
            "page_key": shard["page_key"],
            "blocks": pa.array(blocks, pa.list_(_BLOCK_TYPE)),
        }
    )
    return HostTokenStreams(pages, passage_length)


def _parse_and_shard_pages(pages: DataFrame, shard_bytes: int) -> DataFrame:
    """Parse the pages and add each page's shard and host statistics."""
    keyed_pages = pages.select(
        col("page_id").cast("long"), "url", sanitize_text("html")
    ).withColumns({"page_key": xxhash64("page_id", "url"), "host": extract_host("url")})
    n_shards = least(ceil(col("n_bytes") / shard_bytes), col("host_pages"))
    large_hosts = materialize(
        keyed_pages.groupBy("host")
        .agg(
            count_distinct("page_key").alias("host_pages"),
            F.sum(octet_length("text")).alias("n_bytes"),
        )
        .select("host", "host_pages", n_shards.alias("n_shards"))
        .filter(col("n_shards") > 1)
    )
    parsed_pages = map_batches(
        keyed_pages,
        _parse_html_batch,
        "page_id long, url string, page_key long, host string, blocks binary",
    )
    return (
        join_lookup(
            parsed_pages, large_hosts, ["host"], "page_key", "left", weight="n_shards"
        )
        .fillna({"n_shards": 1})
        .withColumn("shard", pmod("page_key", "n_shards"))
    )


def extract_text(
    pages: DataFrame,
    repeats: BoilerplateThresholds = BoilerplateThresholds(),
    shard_bytes: int = 4 * MEGABYTE,
) -> DataFrame:
    """Extract the main ``text`` of each row of ``pages``, which must have ``page_id``, ``url`` and ``html`` columns.

    The text contains the content blocks in document order, one per line, and is empty if there are none or ``html``
    is null. The output also has ``page_id``, ``url``, ``n_blocks`` and ``n_recurring_blocks``, the number of blocks
    that recur on the same host. Pages without a host are treated as one site. Rows with the same id and URL are all
    returned, but count as one page.
    """

    def get_hash_prefixes(shard: pa.Table, passages: np.ndarray) -> np.ndarray:
        n_bits = (
            shard["n_shards"][0].as_py() * shard_bytes
        ).bit_length() + _SPARE_PREFIX_BITS
        return passages & (-1 << max(64 - n_bits, 0))

    def count_prefixes(shard: pa.Table) -> pa.Table:
        passages, n_pages = _build_token_streams(
            shard, repeats.min_tokens
        ).count_pages()
        is_candidate = n_pages >= (
            repeats.recurring_pages if shard["n_shards"][0].as_py() == 1 else 1
        )
        return pack_counts(
            shard,
            get_hash_prefixes(shard, passages[is_candidate]),
            n_pages[is_candidate],
        )

    def count_passages(shard: pa.Table, candidate_counts: pa.Table) -> pa.Table:
        passages, n_pages = _build_token_streams(
            shard, repeats.min_tokens
        ).count_pages()
        candidate_prefixes, _, _ = unpack_counts(candidate_counts)
        is_candidate = pc.is_in(
            get_hash_prefixes(shard, passages), pa.array(candidate_prefixes)
        ).to_numpy(zero_copy_only=False)
        return pack_counts(shard, passages[is_candidate], n_pages[is_candidate])

    def remove_boilerplate(shard: pa.Table, recurring_counts: pa.Table) -> pa.Table:
        passages, n_pages, sizes = unpack_counts(recurring_counts)
        host_pages = np.repeat(recurring_counts["host_pages"].to_numpy(), sizes)
        is_template = n_pages >= np.maximum(
            repeats.template_pages, repeats.template_share * host_pages
        )
        texts = _build_token_streams(shard, repeats.min_tokens).main_texts(
            passages, is_template
        )
        return texts.add_column(0, "page_id", shard["page_id"]).add_column(
            1, "url", shard["url"]
        )

    def group_recurring_by_shard(counts: DataFrame) -> GroupedData:
        return aggregate_host_counts(counts, repeats.recurring_pages).groupBy(
            _SHARD_KEY
        )

    shards = _parse_and_shard_pages(pages, shard_bytes).groupBy(_SHARD_KEY)
    prefix_counts = shards.applyInArrow(count_prefixes, COUNT_SCHEMA_DDL)
    passage_counts = shards.cogroup(
        group_recurring_by_shard(prefix_counts)
    ).applyInArrow(count_passages, COUNT_SCHEMA_DDL)
    return shards.cogroup(group_recurring_by_shard(passage_counts)).applyInArrow(
        remove_boilerplate,
        "page_id long, url string, text string, n_blocks long, n_recurring_blocks long",
    )
