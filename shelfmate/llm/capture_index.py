"""A two-level index from URLs to their records in WARC archives.

Captures are written as CDXJ lines, sorted by a key that starts with the reversed host so that a
site's pages are contiguous. Lines are compressed in blocks, and a sparse index stores the first
key of each block. A lookup is a binary search of the sparse index and one range read.

The sorted lines are range-partitioned into parts, each with its own block file and sparse index,
so tasks can write and search them in parallel. The ``parts`` table is written last and commits
the index.
"""

from __future__ import annotations

import gzip
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    from_json,
    inline,
    lit,
    reverse,
    split,
    struct,
    to_json,
    when,
)

from shelfmate.limits import task_count
from shelfmate.llm.columns import url_host, url_path, url_query
from shelfmate.llm.files import (
    AtomicFileWriter,
    ReadRange,
    create_folder,
    folder_uri,
    range_reader,
)
from shelfmate.llm.warc import CAPTURE_SCHEMA, target_uri
from shelfmate.llm.workers import map_rows
from shelfmate.sources.sinks import write_table

_PART_FIELDS = "blocks string, directory string, directory_bytes long"
_PARTS_SCHEMA = f"low binary, high binary, {_PART_FIELDS}"
# Keys are routed to parts by a prefix of this length, which limits the size of the boundary list.
_BOUNDARY_KEY_BYTES = 128


def write_index(
    captures_df: DataFrame, index_dir: str, block_lines: int = 1000
) -> None:
    """Index the captures from :func:`shelfmate.llm.warc.write_archives` in a new directory.

    Sorting by the full line lets the captures of a hot URL spread across multiple parts.
    """
    spark = captures_df.sparkSession
    uri = create_folder(spark, index_dir)
    payload = to_json(struct("page_id", "url", "timestamp", "record", "original"))
    line = (
        concat_ws(" ", url_key("url"), "timestamp", payload)
        .cast("binary")
        .alias("line")
    )
    num_parts = task_count(spark, captures_df.count())
    sorted_df = (
        captures_df.select(line)
        .repartitionByRange(num_parts, "line")
        .sortWithinPartitions("line")
    )
    parts_df = map_rows(
        sorted_df, lambda rows: _write_part(rows, uri, block_lines), _PARTS_SCHEMA
    )
    write_table(parts_df, f"{index_dir}/parts")


def find_captures(urls_df: DataFrame, index_dir: str) -> DataFrame:
    """Return each indexed capture whose :func:`url_key` matches an input ``url``, exactly once.

    Null and empty URLs match captures without a URL, and unknown URLs match nothing. Only the part
    metadata is collected to the driver: one row per task that wrote the index.
    """
    spark = urls_df.sparkSession
    uri = folder_uri(spark, index_dir)
    part_rows = spark.read.schema(_PARTS_SCHEMA).parquet(f"{index_dir}/parts").collect()
    parts = sorted(
        (bytes(low), bytes(high), *file_info) for low, high, *file_info in part_rows
    )
    min_keys = [part[0] for part in parts]
    max_keys = [part[1] for part in parts]

    def route_keys(keys: Iterator[tuple]) -> Iterator[tuple]:
        for (key,) in keys:
            prefix = key[:_BOUNDARY_KEY_BYTES]
            for part_id in range(
                bisect_left(max_keys, prefix), bisect_right(min_keys, prefix)
            ):
                yield part_id, key

    def look_up_keys(requests: Iterator[tuple]) -> Iterator[tuple]:
        with range_reader(uri) as read_range:
            for part_id, group in groupby(requests, lambda request: request[0]):
                lines = search_part(
                    read_range, *parts[part_id][2:], (key for _, key in group)
                )
                yield from ((line.split(b" ", 2)[2],) for line in lines)

    keys_df = urls_df.select(target_uri("url").alias("url")).select(
        url_key("url").cast("binary")
    )
    routed_df = map_rows(keys_df.distinct(), route_keys, "part int, key binary")
    requests_df = routed_df.repartition(
        2 * len(parts) + 1, "part"
    ).sortWithinPartitions("part", "key")
    matches_df = map_rows(requests_df, look_up_keys, "fields string")
    return matches_df.select(inline(array(from_json("fields", CAPTURE_SCHEMA))))


def url_key(col_name: str) -> Column:
    """Build a URL sort key: ``https://www.Example.com/a?b#c`` becomes ``com,example,www)/a?b``.

    A URL without ``://`` is returned unchanged.
    """
    reversed_host = array_join(reverse(split(url_host(col_name), r"\.")), ",")
    key = concat(reversed_host, lit(")"), url_path(col_name), url_query(col_name))
    return when(col(col_name).contains("://"), key).otherwise(col(col_name))


def search_part(
    read_range: ReadRange,
    block_file: str,
    index_file: str,
    index_size: int,
    keys: Iterable[bytes],
) -> Iterator[bytes]:
    """Yield the lines in a part that match the sorted ``keys``, reading each block at most once."""
    entries = [
        entry.split(b" ")
        for entry in read_range(index_file, 0, index_size).splitlines()
    ]
    first_keys = [entry[0] for entry in entries]

    @lru_cache(maxsize=2)
    def read_block(block_id: int) -> list[bytes]:
        _, offset, length = entries[block_id]
        return gzip.decompress(
            read_range(block_file, int(offset), int(length))
        ).splitlines()

    for key in keys:
        first_block = max(bisect_left(first_keys, key) - 1, 0)
        for lines in map(read_block, range(first_block, bisect_right(first_keys, key))):
            # Keys are terminated by a space, which sorts before every valid key character.
            yield from lines[
                bisect_left(lines, key + b" ") : bisect_left(lines, key + b"!")
            ]


def _write_part(rows: Iterator[tuple], uri: str, block_lines: int) -> Iterator[tuple]:
    block_writer = index_writer = min_key = max_key = None
    while lines := [line for (line,) in islice(rows, block_lines)]:
        first_key, max_key = (line.partition(b" ")[0] for line in (lines[0], lines[-1]))
        if block_writer is None:
            block_writer = AtomicFileWriter(uri)
            index_writer = AtomicFileWriter(uri)
            min_key = first_key
        byte_range = block_writer.append(
            gzip.compress(b"\n".join(lines) + b"\n", 6, mtime=0)
        )
        index_writer.append(b"%s %d %d\n" % (first_key, *byte_range))
    if block_writer is not None:
        file_info = (
            block_writer.publish(".cdxj.gz"),
            index_writer.publish(".idx"),
            index_writer.size,
        )
        yield min_key[:_BOUNDARY_KEY_BYTES], max_key[:_BOUNDARY_KEY_BYTES], *file_info
