"""Remove near-duplicate lines using an exact set-similarity self-join.

1. Count word frequencies across the corpus and sort each line's word set from rarest to most frequent.
2. Deduplicate lines with identical word sets, keeping the first, before generating any pairs.
3. Index each line by its first few words only, since matching sets must share one of them (prefix filter).
   Posting lists too long for one task are partitioned by the second word their lines could share.
4. Apply the length, positional and parity bitmap filters to the pairs within each posting list.
5. Verify the remaining candidate pairs against the actual words.

One earlier match is enough to remove a line, so each line is first verified against its best candidate only.
Only lines that remain unresolved are paired with all their candidates. This avoids generating every pair in
a cluster of near-duplicates. Long posting lists are salted into partitions of bounded size.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    get,
    least,
    lit,
    log2,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
)

from airlag.llm import line_sets
from airlag.llm.documents import (
    DOC_KEY_COLUMNS,
    join_results,
    broadcast_if_small,
    select_with_doc_key,
    temp_column_name,
)
from airlag.llm.line_sets import LINE_SKETCH_COLUMNS
from airlag.llm.similarity import JaccardThreshold
from airlag.llm.tasks import map_batches, map_groups, map_partitions
from airlag.llm.words import WORD_PATTERN
from airlag.llm.workspace import Workspace, checkpoint_eagerly
from airlag.operators.lookup import Lookup, left_join
from airlag.session import get_parallelism

_LINE_KEYS = ["id", "place"]
_PARTNER_KEYS = ["partner_id", "partner_place"]
_LINE_SCHEMA = "id long, place long, size long, low_bits long, high_bits long"
_SKETCH_SCHEMA = f"{_LINE_SCHEMA}, digest long, second_digest long, prefix array<long>, next_word long, rare int"
_SCREENED_SCHEMA = f"{_LINE_SCHEMA}, list long, salts int, position int, partner_id long, partner_place long, doubt long"
_SALT_EXPR = "pmod(hash(id, place), salts)"
_ENTRIES_PER_BUCKET = 50_000
_DIVISIONS_PER_PART = 16


def dedup_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    *,
    drop_emptied: bool = False,
    count_cells: int = 2**22,
    list_rows: int = 10_000,
) -> DataFrame:
    """Remove lines whose word set has a Jaccard similarity of at least ``threshold`` with an earlier line.

    Lines are split on line feeds and ordered by ``doc_id``, then by line number. An earlier line counts as a
    match even if it is itself removed. Words are compared after ASCII lowercasing.

    Returns the rows of ``docs`` with the deduplicated ``text``, the original line count ``n_lines``, and the
    zero-based line numbers ``removed_lines``. Lines without words are always kept, so null and empty texts are
    unchanged; a null text has no lines. ``drop_emptied`` drops documents that lose all their words. See
    :mod:`airlag.llm.documents` for how null ids, duplicate rows and other columns are handled.

    ``count_cells`` is the size of the word count hash table, which is broadcast at one byte per cell.
    ``list_rows`` is the longest posting list processed without splitting. Both affect performance only.
    """
    spark = docs.sparkSession
    rule = JaccardThreshold.of(threshold)
    texts = select_with_doc_key(docs, "text").drop("doc_id")
    with Workspace(spark, "line-dedup") as workspace:
        levels = spark.sparkContext.broadcast(_frequency_levels(texts, count_cells))
        sketches = map_batches(
            texts,
            partial(line_sets.sketch_lines, rule, levels, list_rows),
            _SKETCH_SCHEMA,
        )
        earliest = F.min(
            struct(*LINE_SKETCH_COLUMNS, "prefix", "next_word", "rare")
        ).alias("line")
        distinct_lines = workspace.store(
            sketches.groupBy("digest", "second_digest").agg(earliest).select("line.*")
        )
        levels.unpersist()

        duplicates = _LineJoin(rule, list_rows, workspace).later_matches(
            distinct_lines, texts
        )
        retained_lines = checkpoint_eagerly(
            _group_line_numbers_by_document(
                distinct_lines.join(duplicates, _LINE_KEYS, "left_anti")
            )
        )
    return _rewrite_documents(docs, retained_lines, drop_emptied)


def _frequency_levels(texts: DataFrame, cells: int) -> np.ndarray:
    """Return the log-scaled word count of each hash cell. Collisions overestimate frequency, which is harmless."""
    counts = map_partitions(
        texts.select("text"),
        partial(line_sets.count_words, cells),
        "cell int, words long",
    )
    level = least(
        ceil(line_sets.LEVELS_PER_DOUBLING * log2(F.sum("words"))), lit(127)
    ).cast("tinyint")
    nonzero_levels = checkpoint_eagerly(
        counts.groupBy("cell").agg(level.alias("level")).filter("level > 0")
    ).toArrow()
    levels = np.zeros(cells, np.int8)
    levels[nonzero_levels["cell"].to_numpy()] = nonzero_levels["level"].to_numpy()
    return levels


@dataclass(frozen=True)
class _LineJoin:
    """Similarity self-join of distinct lines. Adaptive execution handles skew from frequent words or candidates."""

    rule: JaccardThreshold
    list_rows: int
    work: Workspace

    def later_matches(self, sketches: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the keys of lines that match an earlier line."""
        store = self.work.store
        postings = self._screen_prefixes(sketches)
        line_texts = store(
            _get_line_texts(texts, store(_group_line_numbers_by_document(postings)))
        )
        matched = self._try_likeliest(postings, line_texts)
        unresolved = store(
            postings.filter("doubt IS NOT NULL OR salts > 1").join(
                matched, _LINE_KEYS, "left_anti"
            )
        )

        # A large cluster leaves its earliest line unresolved in each partition. Compare those until few remain.
        previous_max_length = math.inf
        while (
            self.list_rows
            < (max_length := _max_posting_list_length(unresolved))
            <= previous_max_length / 2
        ):
            salted = unresolved.filter("salts > 1")
            new_matches = self._try_likeliest(
                self._screen(self._in_parts(salted), salted.count()), line_texts
            )
            matched = matched.union(new_matches)
            unresolved = store(unresolved.join(new_matches, _LINE_KEYS, "left_anti"))
            previous_max_length = max_length
        return matched.union(
            self._verify(
                self._all_candidates(unresolved, postings, line_texts), line_texts
            )
        )

    def _screen_prefixes(self, sketches: DataFrame) -> DataFrame:
        """Filter the posting lists of all prefix words. Rare words have short lists, so they skip the size check."""
        rare = sketches.selectExpr(
            *LINE_SKETCH_COLUMNS,
            "0 AS position",
            "1 AS salts",
            "slice(prefix, 1, rare) AS lists",
        )
        words = sketches.select("*", posexplode("prefix").alias("position", "token"))
        (num_postings,) = sketches.agg(F.sum(size("prefix"))).first()
        frequent = self._in_parts(
            self._by_second_word(words.filter("position >= rare"))
        )
        return self._screen(rare.unionByName(frequent), num_postings or 0)

    def _by_second_word(self, postings: DataFrame) -> DataFrame:
        """Split oversized posting lists into independent sublists, each with its own ``token``.

        The second word shared by matching lines is at most one position past either prefix. A posting is copied
        to the sublist of each such word after its own, which bounds replication regardless of list length.
        """
        later_words_expr = (
            "slice(array_append(prefix, next_word), position + 2, size(prefix))"
        )
        with_salts = left_join(postings, self._long_lists(postings))
        words = with_salts.selectExpr(
            "token",
            "position",
            "salts",
            *LINE_SKETCH_COLUMNS,
            f"nvl2(salts, {later_words_expr}, NULL) AS later",
        )
        sublists_expr = f"transform(later, word -> xxhash64(token, pmod(word, {_DIVISIONS_PER_PART}L * salts)))"
        return words.withColumn(
            "token",
            explode(expr(f"nvl(array_distinct({sublists_expr}), array(token))")),
        )

    def _long_lists(self, postings: DataFrame) -> Lookup:
        """Return the posting lists too long for one task, with their partition count as ``salts``."""
        salt_counts = postings.groupBy("token").agg(
            ceil(count("*") / self.list_rows).cast("int").alias("salts")
        )
        return Lookup.measured(
            self.work.store(salt_counts.filter("salts > 1")), "token"
        )

    def _in_parts(self, postings: DataFrame) -> DataFrame:
        """Salt oversized posting lists into ``salts`` partitions, each keyed by its token XOR its salt."""
        salt_counts = self._long_lists(postings)
        postings = left_join(
            postings.select("token", "position", *LINE_SKETCH_COLUMNS), salt_counts
        ).fillna({"salts": 1})
        return postings.withColumn("lists", expr(f"array(token ^ {_SALT_EXPR})")).drop(
            "token"
        )

    def _screen(self, lines: DataFrame, num_postings: int) -> DataFrame:
        """Return postings that may have a match, each with its best earlier candidate in the same partition."""
        bucket_postings = partial(
            line_sets.deal_entries,
            num_postings // _ENTRIES_PER_BUCKET + get_parallelism(lines.sparkSession),
        )
        blocks = map_partitions(lines, bucket_postings, "bucket long, entries binary")
        screened = map_groups(
            blocks,
            ["bucket"],
            partial(line_sets.screen_lists, self.rule),
            _SCREENED_SCHEMA,
        )
        return self.work.store(
            screened.selectExpr(
                "*", f"{_SALT_EXPR} AS salt", f"list ^ {_SALT_EXPR} AS token"
            ).drop("list")
        )

    def _try_likeliest(self, postings: DataFrame, line_texts: DataFrame) -> DataFrame:
        best_candidate = F.min(struct("doubt", *_PARTNER_KEYS)).alias("best")
        pairs = (
            postings.filter(col("doubt").isNotNull())
            .groupBy(*_LINE_KEYS)
            .agg(best_candidate)
        )
        return self.work.store(
            self._verify(pairs.select(*_LINE_KEYS, "best.*"), line_texts)
        )

    def _all_candidates(
        self, unresolved: DataFrame, postings: DataFrame, line_texts: DataFrame
    ) -> DataFrame:
        """Pair each unresolved posting with every earlier line in its list that passes the filters, across salts."""
        unresolved_tokens = broadcast_if_small(
            self.work.store(unresolved.select("token").distinct())
        )
        candidate_postings = postings.join(unresolved_tokens, "token")
        candidate_texts = line_texts.join(candidate_postings, _LINE_KEYS, "left_semi")
        bitmaps = map_batches(
            candidate_texts,
            line_sets.wide_bitmaps,
            "id long, place long, bits array<long>",
        )
        bitmaps = broadcast_if_small(self.work.store(bitmaps))

        filter_fields = struct(*_LINE_KEYS, "size", "position", "bits")
        all_salts = explode(sequence(lit(0), col("salts") - 1)).alias("salt")
        left = unresolved.join(bitmaps, _LINE_KEYS).select(
            "token", all_salts, filter_fields.alias("one")
        )
        right = candidate_postings.join(bitmaps, _LINE_KEYS).select(
            "token", "salt", filter_fields.alias("other")
        )
        hamming_terms = [
            f"bit_count(one.bits[{i}] ^ other.bits[{i}])"
            for i in range(line_sets.WIDE_BITMAP)
        ]
        passes_filters = line_sets.may_match(
            self.rule, col("one"), col("other"), expr(" + ".join(hamming_terms))
        )
        is_earlier = expr("(other.id, other.place) < (one.id, one.place)")
        pairs = left.join(right, ["token", "salt"]).filter(is_earlier & passes_filters)
        return (
            pairs.select("one.id", "one.place", "other.id", "other.place")
            .toDF(*_LINE_KEYS, *_PARTNER_KEYS)
            .distinct()
        )

    def _verify(self, pairs: DataFrame, line_texts: DataFrame) -> DataFrame:
        text_pairs = pairs.join(
            line_texts.toDF(*_PARTNER_KEYS, "partner_line"), _PARTNER_KEYS
        ).join(line_texts, _LINE_KEYS)
        verify = partial(line_sets.true_matches, self.rule)
        return map_batches(
            text_pairs.select(*_LINE_KEYS, "line", "partner_line"),
            verify,
            "id long, place long",
        )


def _max_posting_list_length(postings: DataFrame) -> int:
    return postings.groupBy("token").count().agg(F.max("count")).first()[0] or 0


def _group_line_numbers_by_document(lines: DataFrame) -> DataFrame:
    variant = shiftright("place", 32).cast("int").alias("variant")
    line_number = col("place").bitwiseAND(0x7FFFFFFF).cast("int")
    return lines.groupBy("id", variant).agg(collect_set(line_number).alias("numbers"))


def _get_line_texts(texts: DataFrame, line_numbers: DataFrame) -> DataFrame:
    """Return the text of the requested lines in each document."""
    split_texts = texts.join(broadcast_if_small(line_numbers), DOC_KEY_COLUMNS).select(
        *DOC_KEY_COLUMNS, "numbers", split("text", "\n").alias("all")
    )
    lines = split_texts.select("*", explode("numbers").alias("number"))
    place = shiftleft(col("variant").cast("long"), 32) + col("number")
    return lines.select("id", place.alias("place"), get("all", "number").alias("line"))


def _rewrite_documents(
    docs: DataFrame, retained_lines: DataFrame, drop_emptied: bool
) -> DataFrame:
    joined, result_col = join_results(docs, retained_lines, "text")
    if drop_emptied:
        joined = joined.filter(
            col(result_col).isNotNull()
            | col("text").isNull()
            | ~col("text").rlike(WORD_PATTERN)
        )
    lines_col = temp_column_name()
    joined = joined.withColumn(lines_col, coalesce(split("text", "\n"), array()))
    line_numbers = transform(lines_col, lambda _, i: i)
    removal_candidates = array_except(
        line_numbers, coalesce(col(result_col)["numbers"], array())
    )
    joined = joined.withColumn(
        "removed_lines",
        F.filter(removal_candidates, lambda i: get(lines_col, i).rlike(WORD_PATTERN)),
    )
    output_lines = transform(
        array_except(line_numbers, "removed_lines"), lambda i: get(lines_col, i)
    )
    text = when(size("removed_lines") > 0, array_join(output_lines, "\n")).otherwise(
        col("text")
    )
    return joined.withColumns({"text": text, "n_lines": size(lines_col)}).drop(
        result_col, lines_col
    )
