"""Exact substring deduplication on bytes, using suffix sorting over a prefix-free parse.

1. Parse texts into phrases and shuffle only a hash of each phrase's trigger. A phrase whose
   trigger hash occurs once has no duplicate windows.
2. Build a dictionary of contexts from the remaining phrases. A context is a phrase plus the
   surrounding bytes that its windows cover. Each distinct context is stored once.
3. If a context occurs more than once, all its windows are duplicates. For the other contexts,
   find the unique windows by sorting the suffixes of each trigger's contexts.
4. Subtract the unique windows from the windows of step 2 to get the duplicate windows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    inline,
    length,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    stack,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from turnwise.llm import documents
from turnwise.llm.arrays import blocks, run_bounds, segment_sums
from turnwise.llm.batches import BLOCK_BYTES, Columns, flat_map_texts, map_batches
from turnwise.llm.cutting import remove_byte_ranges
from turnwise.llm.expressions import let
from turnwise.llm.prefix_free import DIGEST_BYTES, PrefixFreeParser
from turnwise.llm.texts import Texts
from turnwise.llm.workspace import Workspace, find_rows_with_duplicate_keys
from turnwise.operators.skew import null_safe_join
from turnwise.storage.scratch import materialize

SEGMENT_WINDOWS = 1 << 15

_SEGMENT_KEY = (*documents.KEY_COLUMNS, "offset")


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, contexts_per_sort: int = 50_000
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including the first, so no tie-breaking is needed. They may
    overlap or be in the same text, but never span two texts. Adds ``kept_bytes``, the maximal
    ``removed_spans`` and ``n_removed``. Offsets and counts are in UTF-8 bytes, so a removed span
    may split a multi-byte character.

    Each row is a separate document regardless of its id, so duplicate rows match each other and
    lose their text. Null, empty and short texts are left intact.

    A trigger with more than ``contexts_per_sort`` distinct contexts is too large to sort in one
    task. Its windows are partitioned by content and counted instead, with the same result.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    parser = PrefixFreeParser(min_bytes)
    segments = _split_into_segments(docs, min_bytes)
    with Workspace(docs.sparkSession) as workspace:
        phrases = _find_shared_phrases(workspace, segments, parser)
        contexts = workspace.store(_distinct_contexts(segments, phrases, parser))
        digest = substring("context", col("lead") + 1, DIGEST_BYTES)
        contexts = contexts.withColumn("trigger", xxhash64(digest))
        context_counts = contexts.groupBy("trigger").count()
        skewed_triggers = workspace.store(
            context_counts.filter(col("count") > contexts_per_sort).select("trigger")
        )
        unique_by_sort = _find_unique_windows_by_sort(
            contexts.join(skewed_triggers, "trigger", "anti"), parser
        )
        unique_by_count = _find_unique_windows_by_count(
            contexts.join(skewed_triggers, "trigger", "semi"), parser.short_depth
        )
        removal_ranges = materialize(
            _cuts(phrases, unique_by_sort.unionByName(unique_by_count), min_bytes)
        )
    return remove_byte_ranges(docs, removal_ranges)


def _split_into_segments(docs: DataFrame, window_size: int) -> DataFrame:
    """Split texts into overlapping segments of bounded size, so each window lies in exactly one."""

    def build_segments(content: Column) -> Column:
        def build_segment(offset: Column) -> Column:
            segment_bytes = substring(
                content, offset + 1, SEGMENT_WINDOWS + window_size - 1
            )
            return struct(offset.alias("offset"), segment_bytes.alias("text"))

        offsets = sequence(lit(0), length(content) - window_size, lit(SEGMENT_WINDOWS))
        return when(length(content) >= window_size, transform(offsets, build_segment))

    exploded_segments = inline(let(col("text").cast("binary"), build_segments))
    return documents.select_key_and_text(docs).select(
        *documents.KEY_COLUMNS, exploded_segments
    )


def _find_shared_phrases(
    workspace: Workspace, segments: DataFrame, parser: PrefixFreeParser
) -> DataFrame:
    """Collect, per segment, the ``phrases`` whose trigger occurs more than once in the corpus."""
    schema = "start int, count int, lead int, trigger long"
    phrases = sort_array(collect_set(struct("start", "count", "lead"))).alias("phrases")
    with Workspace(segments.sparkSession) as temp_workspace:
        parsed_phrases = temp_workspace.store(
            flat_map_texts(segments, lambda t: parser.parse(Texts.of(t)), schema)
        )
        shared_phrases = find_rows_with_duplicate_keys(
            temp_workspace, parsed_phrases, ["trigger"]
        )
        return workspace.store(shared_phrases.groupBy(*_SEGMENT_KEY).agg(phrases))


def _distinct_contexts(
    segments: DataFrame, phrases: DataFrame, parser: PrefixFreeParser
) -> DataFrame:
    """Deduplicate contexts, keeping the document key and ``start`` only if they occur once."""

    def extract_contexts(content: Column) -> Column:
        def add_context(phrase: Column) -> Column:
            trigger_pos = phrase.start + phrase.lead + 1
            trigger_length = parser.trigger_length
            tail_length = (
                phrase["count"] - phrase.lead + parser.depth - trigger_length - 1
            )
            context = concat(
                substring(content, phrase.start + 1, phrase.lead),
                substring(
                    _digest(substring(content, trigger_pos, trigger_length)),
                    1,
                    DIGEST_BYTES,
                ),
                substring(content, trigger_pos + trigger_length, tail_length),
            )
            return phrase.withField("context", context)

        return transform("phrases", add_context)

    def value_if_unique(column: Column) -> Column:
        return when(count("*") == 1, F.min(column))

    return (
        null_safe_join(segments, phrases, _SEGMENT_KEY)
        .select(*_SEGMENT_KEY, inline(let(col("text"), extract_contexts)))
        .groupBy("lead", "context")
        .agg(
            *(value_if_unique(col(name)).alias(name) for name in documents.KEY_COLUMNS),
            value_if_unique(col("offset") + col("start")).alias("start"),
        )
    )


def _digest(content: Column) -> Column:
    return unhex(sha2(content, 256))


def _find_unique_windows_by_sort(
    contexts: DataFrame, parser: PrefixFreeParser
) -> DataFrame:
    """Find runs of unique windows (``start``, ``count``) by sorting each trigger's suffixes."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _rebatch_by_trigger(batches, 8 * BLOCK_BYTES // parser.depth):
            bounds = run_bounds(batch["trigger"].to_numpy())
            unique_context_counts = segment_sums(
                batch["start"].is_valid().to_numpy(False), bounds
            )
            batch = batch.filter(np.repeat(unique_context_counts > 0, np.diff(bounds)))
            if batch.num_rows:
                texts = Texts.of(batch["context"])
                leads = batch["lead"].to_numpy()
                row_indices, run_offsets, run_lengths = parser.unique_windows(
                    texts, leads
                )
                columns = {
                    name: batch[name].take(row_indices)
                    for name in (*documents.KEY_COLUMNS, "start")
                }
                yield columns | {"skipped": run_offsets, "count": run_lengths}

    sorted_contexts = contexts.repartition("trigger").sortWithinPartitions("trigger")
    schema = "doc_id long, text_hash long, start int, skipped int, count int"
    unique_runs = map_batches(sorted_contexts, search_partition, schema).filter(
        col("start").isNotNull()
    )
    return unique_runs.withColumn("start", col("start") + col("skipped")).drop(
        "skipped"
    )


def _rebatch_by_trigger(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Resize sorted batches to about ``rows`` rows, keeping each trigger in a single batch."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        bounds = run_bounds(batch["trigger"].to_numpy())
        chunks = [
            batch[bounds[b.start] : bounds[b.stop]]
            for b in blocks(np.diff(bounds), rows)
        ]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending


def _find_unique_windows_by_count(contexts: DataFrame, window_size: int) -> DataFrame:
    """Find the same windows as ``_find_unique_windows_by_sort`` by counting their occurrences."""
    window_offsets = explode(sequence(lit(0), length("context") - window_size))
    window_digest = _digest(substring("context", col("step") + 1, window_size))
    return (
        contexts.withColumn("step", window_offsets)
        .groupBy(window_digest.alias("window"))
        .agg(
            *(F.min(name).alias(name) for name in documents.KEY_COLUMNS),
            F.min(col("start") + col("step")).alias("start"),
            count("*").alias("count"),
        )
        .filter((col("count") == 1) & col("start").isNotNull())
        .select(*documents.KEY_COLUMNS, "start", lit(1).alias("count"))
    )


def _cuts(phrases: DataFrame, unique_windows: DataFrame, window_size: int) -> DataFrame:
    """Return, per document, the byte ``ranges`` covered by the duplicate windows of ``phrases``.

    Uses a sweep line: each run of candidate windows emits +1 at its start and -1 at its end, and
    each unique run emits the opposite. Most deltas cancel out, and the remaining positions
    alternate between the starts and ends of duplicate runs.
    """

    def build_boundary_deltas(windows: DataFrame, delta: int) -> DataFrame:
        start = col("start")
        end = col("start") + col("count")
        events = stack(lit(2), start, lit(delta), end, lit(-delta))
        return windows.select(*documents.KEY_COLUMNS, events.alias("place", "step"))

    def build_byte_ranges(bounds: Column) -> Column:
        def build_byte_range(i: Column) -> Column:
            return struct(
                bounds[i].alias("start"), (bounds[i + 1] + window_size - 1).alias("end")
            )

        return transform(sequence(lit(0), size(bounds) - 1, lit(2)), build_byte_range)

    candidates = phrases.select(*_SEGMENT_KEY, inline("phrases"))
    candidates = candidates.withColumn("start", col("offset") + col("start"))
    return (
        build_boundary_deltas(candidates, 1)
        .unionByName(build_boundary_deltas(unique_windows, -1))
        .groupBy(*documents.KEY_COLUMNS, "place")
        .agg(F.sum("step").alias("step"))
        .filter(col("step") != 0)
        .groupBy(*documents.KEY_COLUMNS)
        .agg(let(sort_array(collect_list("place")), build_byte_ranges).alias("ranges"))
    )
