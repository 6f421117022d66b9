"""Split CSV files into records in parallel, even when fields contain line breaks.

Spark's multiline reader needs one task per file, because a task that starts mid-file can't know
whether it is inside a quoted field. Here a first pass computes, for each file split and both
initial quote states, how many records start in it and whether it ends inside quotes. Chaining
these summaries gives every split its actual initial state and its first record number.

If there are no multiline records and record numbers aren't needed, each line is a record and both
passes stay in the JVM. Only records that cross a split boundary are shuffled.
"""

import csv
from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from covertide.operators.python_steps import Batches, map_batches, iter_run_bounds

# A quote opens a field only at the field's start; elsewhere it is an ordinary character.
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)
# Line flags: ends in quotes if it starts outside them; ends in quotes if it starts in them; blank.
_OPENS, _STAYS, _BLANK = 1, 2, 4
_LEADING_LINES = 2000
_FRAGMENT_SCHEMA = "file bigint, record_no bigint, record string, offset bigint"
_SPLIT_MISMATCH_MESSAGE = (
    "The files changed between two passes, or were split differently. If the number of executors "
    "varies, set spark.sql.files.minPartitionNum."
)


class Split(NamedTuple):
    """Metadata for one file split. Records are numbered from 0, and the header is record -1."""

    file: str
    offset: int
    first_record: int
    starts_inside: bool
    ends_inside: bool
    lines: int


class SplitIndex(NamedTuple):
    """Metadata from the first pass, with one entry per split, like Spark's own scan plan."""

    lines: DataFrame
    header_lines: list[str]
    splits: Mapping[int, Split]
    has_line_breaks: bool
    records_per_file: Mapping[str, int]

    @property
    def header(self) -> list[str]:
        first, *others = [next(csv.reader([line])) for line in self.header_lines] or [
            []
        ]
        for other in others:
            if other != first:
                raise ValueError(
                    f"The files differ in their header: {first} and {other}."
                )
        return first

    def records(self, numbered: bool) -> DataFrame:
        """Return one row per non-header `record`, with `file` and `record_no` if `numbered`."""
        if not numbered and not self.has_line_breaks:
            df = self.lines.select(
                _strip_carriage_return(F.col("line")).alias("record")
            )
            return df.filter(~F.col("record").isin("", *self.header_lines))
        file_ids = {file: file_id for file_id, file in enumerate(self.records_per_file)}
        df = _extract_record_fragments(
            self.lines, self.splits, file_ids, whole=True
        ).drop("offset")
        if fragment_splits := {
            key: x for key, x in self.splits.items() if x.starts_inside or x.ends_inside
        }:
            fragments = _extract_record_fragments(
                self.lines.filter(F.col("split").isin(*fragment_splits)),
                fragment_splits,
                file_ids,
                whole=False,
            )
            sorted_fragments = F.sort_array(
                F.collect_list(F.struct("offset", "record"))
            )["record"]
            merged = fragments.groupBy("file", "record_no").agg(
                F.concat_ws("\n", sorted_fragments)
            )
            df = df.union(merged)
        df = df.filter(F.col("record_no") >= 0)
        file = F.get(
            F.lit(list(file_ids)).cast("array<string>"), F.col("file").cast("int")
        )
        return df.withColumns(
            {"file": file, "record": _strip_carriage_return(F.col("record"))}
        )


def build_split_index(spark: SparkSession, path: str) -> SplitIndex:
    """Run the first pass over a file, folder or glob and index its splits."""
    lines = _read_lines(spark, path)
    summaries = _summarize_plain_files(lines) or _collect_split_summaries(lines)
    splits = {}
    headers = set()
    has_line_breaks = False
    records_per_file = {}
    for file_path, file_summaries in groupby(
        sorted(summaries), lambda summary: summary.file
    ):
        record_no, in_quotes = -1, False
        for file, offset, key, line_count, header, outcomes in file_summaries:
            record_count, ends_in_quotes, is_multiline = outcomes[in_quotes]
            splits[key] = Split(
                file, offset, record_no, in_quotes, ends_in_quotes, line_count
            )
            record_no = record_no + record_count
            in_quotes = ends_in_quotes
            has_line_breaks |= is_multiline
            headers.add(header)
        records_per_file[file_path] = max(record_no, 0)
    return SplitIndex(
        lines, sorted(headers - {None}), splits, has_line_breaks, records_per_file
    )


def _summarize_plain_files(lines: DataFrame) -> list[Row] | None:
    """Summarize splits in the JVM. Return None if headers differ or a line leaves a quote open."""
    line = _strip_carriage_return(F.col("line"))
    is_nonblank = F.col("flags").bitwiseAND(_BLANK) == 0
    is_header_candidate = is_nonblank & (F.col("offset") == 0)
    # Exit early on an unclosed quote in the leading lines to avoid a wasted full scan.
    if any(flags & _OPENS for (flags,) in lines.select("flags").take(_LEADING_LINES)):
        return None
    (header,) = lines.filter(is_header_candidate).select(line).first() or [""]
    header_matches = F.first(
        F.when(is_header_candidate, line == header), ignorenulls=True
    )
    needs_fallback = F.bool_or(
        F.col("flags").bitwiseAND(_OPENS) > 0
    ) | header_matches.eqNullSafe(False)
    outcome = F.struct(
        F.count_if(is_nonblank), F.lit(False), needs_fallback.alias("is_odd")
    )
    summaries = lines.groupBy("file", "offset").agg(
        _split_key("file", "offset"),
        F.count("*"),
        F.when(header_matches, header),
        F.array(outcome).alias("outcomes"),
    )
    summaries = summaries.collect()
    return (
        None if any(summary.outcomes[0].is_odd for summary in summaries) else summaries
    )


def _collect_split_summaries(lines: DataFrame) -> list[Row]:
    first_split_lines = F.when(F.col("offset") == 0, F.col("line")).alias("line")
    return map_batches(
        lines.select("split", "file", "offset", "flags", first_split_lines),
        _summarize_splits,
        "file string, offset bigint, split bigint, lines bigint, header string, "
        "outcomes array<struct<records: bigint, ends_inside: boolean, breaks: boolean>>",
    ).collect()


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    line = F.col("value")
    file = F.col("_metadata.file_path")
    offset = F.col("_metadata.file_block_start")
    opens_quote, stays_quoted = (
        text.rlike(_UNCLOSED_QUOTE_PATTERN)
        for text in (line, F.concat(F.lit('"'), line))
    )
    flags = (
        F.when(
            line.contains('"'),
            opens_quote.cast("int") * _OPENS + stays_quoted.cast("int") * _STAYS,
        )
        .when(line.isin("", "\r"), _STAYS | _BLANK)
        .otherwise(_STAYS)
    )
    return spark.read.text(path, lineSep="\n").select(
        _split_key(file, offset),
        file.alias("file"),
        offset.alias("offset"),
        line.alias("line"),
        flags.alias("flags"),
    )


def _split_key(file: Column | str, offset: Column | str) -> Column:
    return F.xxhash64(file, offset).alias("split")


def _strip_carriage_return(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _group_by_split(batches: Batches) -> Iterator[tuple[int, Batches]]:
    """Group lines by split, preserving scan order."""
    chunks = (
        batch[a:b]
        for batch in batches
        for a, b in iter_run_bounds(batch["split"].to_numpy())
    )
    return groupby(chunks, lambda chunk: chunk["split"][0].as_py())


def _find_record_boundaries(
    lines: pa.RecordBatch, in_quotes: bool
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return record-start and continuation masks, and whether the last line ends inside quotes."""
    flags = np.concatenate([[(_OPENS | _STAYS) * in_quotes], lines["flags"].to_numpy()])
    opens_quote = flags & _OPENS > 0
    stays_quoted = flags & _STAYS > 0
    # Each line either resets the quote state to a fixed value, preserves it or toggles it.
    last_reset = np.maximum.accumulate(
        np.where(opens_quote == stays_quoted, np.arange(len(flags)), 0)
    )
    toggles = np.cumsum(opens_quote & ~stays_quoted)
    ends_in_quotes = opens_quote[last_reset] ^ (
        (toggles - toggles[last_reset]) % 2 == 1
    )
    return (
        ~ends_in_quotes[:-1] & (flags[1:] & _BLANK == 0),
        ends_in_quotes[:-1],
        bool(ends_in_quotes[-1]),
    )


def _summarize_splits(batches: Batches) -> Iterator[list]:
    for _, chunks in _group_by_split(batches):
        line_count = 0
        header = None
        outcomes = [(0, False, False), (0, True, False)]
        for chunk in chunks:
            line_count += len(chunk)
            nonblank = np.flatnonzero(chunk["flags"].to_numpy() & _BLANK == 0)
            if (
                header is None
                and len(nonblank)
                and (line := chunk["line"][nonblank[0]].as_py())
            ):
                header = line.removesuffix("\r")
            for initial_state, (record_count, in_quotes, is_multiline) in enumerate(
                outcomes
            ):
                is_start, is_continuation, in_quotes = _find_record_boundaries(
                    chunk, in_quotes
                )
                outcomes[initial_state] = (
                    record_count + is_start.sum(),
                    in_quotes,
                    is_multiline or is_continuation.any(),
                )
        yield [
            *chunk.select(["file", "offset", "split"])[:1].columns,
            [line_count],
            [header],
            [outcomes],
        ]


def _extract_record_fragments(
    lines: DataFrame,
    splits: Mapping[int, Split],
    file_ids: Mapping[str, int],
    whole: bool,
) -> DataFrame:
    """Return records contained in one split if `whole`, otherwise fragments of cross-split records.

    The `file` column holds an id from `file_ids`, because a path is often longer than a record.
    """

    def assemble_records(
        split: Split, chunks: Batches
    ) -> Iterator[tuple[int, pa.Array, bool]]:
        """Yield (first record number, records, whether they end within the split) tuples."""
        record_no = split.first_record - split.starts_inside
        in_quotes = split.starts_inside
        buffer, line_count = pa.array([], pa.string()), 0
        for chunk in chunks:
            is_start, is_continuation, in_quotes = _find_record_boundaries(
                chunk, in_quotes
            )
            in_record = is_start | is_continuation
            line_count = line_count + len(chunk)
            bounds = np.union1d([0], np.flatnonzero(is_start[in_record]) + len(buffer))
            buffer = pa.concat_arrays([buffer, chunk["line"].filter(in_record)])
            yield record_no, pc.binary_join(
                pa.ListArray.from_arrays(bounds, buffer), "\n"
            ), True
            record_no = record_no + len(bounds) - 1
            buffer = buffer[bounds[-1] :]
        if line_count != split.lines:
            raise RuntimeError(_SPLIT_MISMATCH_MESSAGE)
        if len(buffer):
            yield record_no, pa.array(["\n".join(buffer.to_pylist())]), not in_quotes

    def process_batches(batches: Batches) -> Iterator[list]:
        for key, chunks in _group_by_split(batches):
            if (split := splits.get(key)) is None:
                raise RuntimeError(_SPLIT_MISMATCH_MESSAGE)
            for first_record_no, records, ends_in_split in assemble_records(
                split, chunks
            ):
                record_numbers = np.arange(
                    first_record_no, first_record_no + len(records)
                )
                mask = ((record_numbers >= split.first_record) & ends_in_split) == whole
                split_position = file_ids[split.file], split.offset
                file_id, offset = (pa.repeat(x, mask.sum()) for x in split_position)
                yield [file_id, record_numbers[mask], records.filter(mask), offset]

    return map_batches(
        lines.select("split", "flags", "line"), process_batches, _FRAGMENT_SCHEMA
    )
