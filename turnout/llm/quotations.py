"""Converts email and forum threads with quoted replies into chat transcripts.

Each message is split into its body and its quotes by nesting level. Every sentence is hashed after
normalising case, line wrapping and whitespace, so trimmed or re-wrapped quotes still match. Quoted
sentences are joined to the first message in the thread whose body contains them. A message's parent
is the latest message that it quotes at the outermost level with a match.
"""

import itertools
import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.llm.arrays import iter_chunks
from turnout.llm.tables import (
    Store,
    salted_join,
    scratch_tables,
    materialize,
    text_or_empty,
    with_range_partition,
)

TURNS_PER_PART = 64

_QUOTE_MARKS = re.compile(r"(?:[ \t]*+>)*+")
_ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|said|schrieb|a écrit|escribió) ?:$", re.IGNORECASE
)
_SENTENCE_BREAK = re.compile(r"(?<=[.!?]) ")


def build_conversations(
    messages: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Group ``(thread_id, position, role, text)`` rows into conversations and strip quoted text.

    A conversation is a root message, which quotes no earlier message, plus all direct and indirect
    replies. Turns are ordered by depth and then by position, so a reply always follows its parent.
    Long conversations are split into parts. Returns ``thread_id, root_position, conversation_id,
    part, n_turns, turns, chat``. Each turn has ``position, reply_to, depth, role, text``, and
    ``chat`` renders each turn as ``<|role|>`` and its text on separate lines.

    Quotes of later or unknown messages are stripped but create no reply link. Rows are deduplicated
    on all four columns. Null thread ids form one thread, and null positions sort first. A null role
    defaults to ``unknown`` and a null text to the empty string. Messages with the same position are
    ordered by content hash.
    """
    role = F.coalesce("role", F.lit("unknown"))
    text = F.make_valid_utf8(text_or_empty())
    message_key = F.struct(
        "thread_id", "position", F.xxhash64(role, text).alias("digest")
    )
    deduplicated = messages.select(
        message_key.alias("message"), role.alias("role"), text.alias("text")
    ).distinct()
    null_sentences = F.lit(None).cast("array<struct<level: int, hash: long>>")
    with scratch_tables(messages.sparkSession, "quotations") as store:
        parsed = store(
            deduplicated.mapInArrow(
                _parse_messages,
                deduplicated.withColumn("sentences", null_sentences).schema,
            )
        )
        parents = _find_parents(parsed, store)
        replies = store(parsed.select("message").join(parents, "message", "left"))
        turn_numbers = _number_turns(_find_roots(replies, store), store)
        turns = turn_numbers.join(parsed.drop("sentences"), "message")
        return materialize(_build_transcripts(turns, turns_per_part), "conversations")


def split_quotes(text: str) -> tuple[str, list[tuple[int, str]]]:
    """Return the unquoted body and all normalised sentences with their quote level (0: unquoted).

    An attribution line such as "Ada wrote:" is dropped if a more deeply nested quote follows it.
    """
    lines, next_level = [], 0
    for line in reversed(text.splitlines()):
        quote_prefix = _QUOTE_MARKS.match(line)[0]
        level, content = quote_prefix.count(">"), line[len(quote_prefix) :]
        if not (level < next_level and _ATTRIBUTION.search(content.rstrip())):
            lines.append((level, content))
        if content.strip():
            next_level = level
    lines.reverse()

    sentences = []
    paragraphs = itertools.groupby(lines, lambda line: (line[0], bool(line[1].strip())))
    for (level, has_text), paragraph in paragraphs:
        if has_text:
            words = " ".join(content for _, content in paragraph).casefold().split()
            sentences += [
                (level, sentence) for sentence in _SENTENCE_BREAK.split(" ".join(words))
            ]
    return (
        "\n".join(content for level, content in lines if level == 0).strip(),
        sentences,
    )


def _parse_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sentences_type = pa.list_(pa.struct([("level", pa.int32()), ("hash", pa.int64())]))
    for chunk in iter_chunks(batches):
        bodies, sentences_per_message = zip(
            *map(split_quotes, chunk["text"].to_pylist())
        )
        hashed_sentences = [
            [
                (level, xxhash.xxh3_64_intdigest(sentence.encode()) >> 1)
                for level, sentence in set(sentences)
            ]
            for sentences in sentences_per_message
        ]
        yield (
            chunk.drop_columns("text")
            .append_column("text", pa.array(bodies, pa.string()))
            .append_column("sentences", pa.array(hashed_sentences, sentences_type))
        )


def _find_parents(parsed: DataFrame, store: Store) -> DataFrame:
    """Return ``message, parent`` for each message that quotes an earlier one."""
    sentences = parsed.select("message", F.inline("sentences")).select(
        "message", "level", F.struct("message.thread_id", "hash").alias("sentence")
    )
    is_quote = F.col("level") > 0
    quote_sources = store(
        sentences.groupBy("sentence")
        .agg(
            F.min(F.when(~is_quote, F.col("message"))).alias("original"),
            F.count_if(is_quote).alias("n_rows"),
        )
        .filter(F.col("original").isNotNull() & (F.col("n_rows") > 0))
    )
    return (
        salted_join(sentences.filter(is_quote), quote_sources, ["sentence"], "message")
        .filter(F.col("original") < F.col("message"))
        .groupBy("message")
        .agg(F.max(F.struct(-F.col("level"), "original"))["original"].alias("parent"))
    )


def _find_roots(replies: DataFrame, store: Store) -> DataFrame:
    """Add ``root`` and ``depth`` by pointer jumping, doubling the path length on each iteration."""
    paths = replies.withColumns(
        {
            "root": F.coalesce("parent", "message"),
            "depth": F.col("parent").isNotNull().cast("long"),
            "is_done": F.col("parent").isNull(),
        }
    )
    resolved_dfs = []
    while not (unresolved := paths.filter(~F.col("is_done"))).isEmpty():
        ancestors = reduce(DataFrame.union, resolved_dfs, paths).select(
            F.col("message").alias("root"),
            F.struct("root", "depth", "is_done").alias("next"),
        )
        resolved_dfs.append(paths.filter("is_done"))
        depth = (F.col("depth") + F.col("next.depth")).alias("depth")
        paths = store(
            unresolved.join(ancestors, "root").select(
                "message", "parent", "next.root", depth, "next.is_done"
            )
        )
    return reduce(DataFrame.union, resolved_dfs, paths).drop("is_done")


def _number_turns(messages: DataFrame, store: Store) -> DataFrame:
    """Add ``turn_no`` per conversation without shuffling an entire conversation to one task."""
    partitioned = store(with_range_partition(messages, "root", "depth", "message"))
    range_offset = F.sum("count").over(
        Window.partitionBy("root").orderBy("range_no")
    ) - F.col("count")
    offsets = (
        partitioned.groupBy("root", "range_no")
        .count()
        .withColumn("n_before", range_offset)
    )
    row_number = F.row_number().over(
        Window.partitionBy("root", "range_no").orderBy("depth", "message")
    )
    return partitioned.join(offsets, ["root", "range_no"]).select(
        "message",
        "parent",
        "root",
        "depth",
        (F.col("n_before") + row_number - 1).alias("turn_no"),
    )


def _build_transcripts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    reply_to = F.col("parent.position").alias("reply_to")
    turn = F.struct("message.position", reply_to, "depth", "role", "text").alias("turn")
    rendered = F.transform(
        "turns", lambda x: F.format_string("<|%s|>\n%s", x["role"], x["text"])
    )
    return (
        turns.groupBy("root", F.floor(F.col("turn_no") / turns_per_part).alias("part"))
        .agg(
            F.sort_array(F.collect_list(F.struct("turn_no", turn)))["turn"].alias(
                "turns"
            )
        )
        .select(
            "root.thread_id",
            F.col("root.position").alias("root_position"),
            F.xxhash64("root").alias("conversation_id"),
            "part",
            F.size("turns").alias("n_turns"),
            "turns",
            F.array_join(rendered, "\n").alias("chat"),
        )
    )
