"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases found in each language's training text. Encoding
a phrase against a training text of n bytes costs log2(n) bits, which compensates for differences in
training set size. The prediction is the language that needs the fewest bits.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    greatest,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_replace,
    struct,
    when,
    xxhash64,
)

from pagetide.llm.batches import lengths_to_offsets, to_byte_buffer
from pagetide.llm.suffix_automaton import PhraseTable
from pagetide.llm.tables import TEXT_JOIN_BROADCAST_BYTES, text_or_empty
from pagetide.operators.joins import skew_aware_join
from pagetide.operators.ranking import top_k_per_group
from pagetide.runtime.literals import nested_literal
from pagetide.runtime.scratch import Snapshot

UNDETERMINED = "und"
# Size limit for the automata broadcast in one pass. Each takes 4 bytes per state and distinct byte,
# with up to two states per training byte: about 8 MB for an alphabet at the default sample size.
PASS_BYTES = 64 << 20
# Long texts are parsed in parallel chunks of this size, then corrected at the chunk boundaries.
STRETCH_BYTES = 2048

# The running prediction: the best language so far, its bit cost and phrase count, the summed odds
# of all scored languages relative to it, and the text length.
_GUESS = "lang string, bits double, phrases double, odds double, length double"


class LanguageModel:
    """A language classifier with one suffix automaton per ``lang``, built from its ``known`` text.

    Any number of languages is supported. Automata are broadcast in batches whose measured size is
    at most ``pass_bytes``, and each batch takes one pass over the documents.
    """

    def __init__(self, training_texts: DataFrame, pass_bytes: int = PASS_BYTES):
        self.known = Snapshot(training_texts.select("lang", "known"))
        self.pass_bytes = pass_bytes

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        sample_docs: int = 64,
        sample_bytes: int = 64 << 10,
        max_row_bytes: int = 256 << 10,
        pass_bytes: int = PASS_BYTES,
    ) -> "LanguageModel":
        """Train on a bounded sample of the rows that have a ``lang`` and a letter in ``text``.

        Texts are never truncated. Each language uses at most ``sample_docs`` distinct texts and
        ``sample_bytes`` in total. Texts within an equal share of that budget are sampled first, by
        hash, so that no long text dominates; the rest follow, shortest first. If even the shortest
        exceeds the budget, it is used alone, provided it is no larger than ``max_row_bytes``.
        """
        text = text_or_empty()
        rows = labelled.filter(col("lang").isNotNull() & _has_letter(text)).select(
            col("lang").cast("string"), text.alias("text"), xxhash64(text).alias("draw")
        )
        size = octet_length("text")
        sort_key = struct(greatest(size, lit(sample_bytes // sample_docs)), "draw")
        candidates = rows.select(
            "lang", "draw", size.alias("size"), sort_key.alias("turn")
        )
        running_bytes = F.sum("size").over(Window.partitionBy("lang").orderBy("place"))
        budget = when(col("place") == 1, max(max_row_bytes, sample_bytes)).otherwise(
            sample_bytes
        )
        with Snapshot(candidates) as snapshot:
            ranked = _sample_per_language(snapshot.rows, sample_docs).withColumn(
                "fits", running_bytes <= budget
            )
            sample_keys = Snapshot(ranked.filter("fits").select("lang", "draw"))
        with sample_keys:
            sample = skew_aware_join(
                rows,
                sample_keys,
                ["lang", "draw"],
                "inner",
                broadcast_bytes=TEXT_JOIN_BROADCAST_BYTES,
            )
            training_text = array_join(
                array_sort(collect_set(_normalize_words(col("text")))), ""
            )
            return cls(
                sample.groupBy("lang").agg(training_text.alias("known")), pass_bytes
            )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` per row, based only on its full ``text``.

        The score, from 0 to 1, is the predicted language's probability times the fraction of the
        text that continues a phrase, so it is low for ties and unseen languages. Ties are broken
        by ascending language name. A text that is null or has no letters gets 'und' with score 0,
        as does every text if the model is empty. Duplicate rows and null ids are scored normally.
        Other columns are dropped, and empty input produces no rows.
        """
        predictions = self._judged(docs.select("doc_id", "text"))
        return predictions.select("row.doc_id", "lang_pred", "score")

    def keep(
        self, docs: DataFrame, min_score: float, languages: Sequence[str] | None = None
    ) -> DataFrame:
        """Keep rows predicted as one of ``languages`` (default: any) with at least ``min_score``.

        All columns are preserved. An empty model cannot distinguish languages, so by default it
        drops only texts with no letters.
        """
        if not self.known.count and not languages:
            return docs.filter(_has_letter(text_or_empty()))
        matches = self._judged(docs).filter(col("score") >= min_score)
        if languages:
            matches = matches.filter(col("lang_pred").isin(*languages))
        return matches.filter(col("lang_pred") != UNDETERMINED).select("row.*")

    def portions(self) -> Iterator[list[tuple]]:
        """Yield batches of ``(lang, bits_per_phrase, *automaton_arrays)``, sorted by language.

        An automaton larger than ``pass_bytes`` gets its own batch.
        """
        batch, batch_bytes = [], 0
        for lang, training_text in self.known.rows.orderBy("lang").toLocalIterator():
            table = PhraseTable.of(training_text := training_text.encode())
            if batch and batch_bytes + table.moves.nbytes > self.pass_bytes:
                yield batch
                batch, batch_bytes = [], 0
            batch.append((lang, np.log2(len(training_text) + 2), *table))
            batch_bytes += table.moves.nbytes
        if batch:
            yield batch

    def _judged(self, docs: DataFrame) -> DataFrame:
        """Predict ``lang_pred`` and ``score`` per ``row``, materializing all but the last pass."""
        initial = {
            "lang": UNDETERMINED,
            "bits": 1e300,
            "phrases": 0,
            "odds": 0,
            "length": 0,
        }
        rows = docs.select(
            struct("*").alias("row"), nested_literal(initial, _GUESS).alias("best")
        )
        words = _normalize_words(coalesce(col("row.text").cast("string"), lit("")))
        snapshot = automata = None
        for batch in self.portions():
            if automata:
                previous_snapshot = snapshot
                snapshot = Snapshot(rows)
                rows = snapshot.rows
                automata.destroy()
                if previous_snapshot:
                    previous_snapshot.discard()
            automata = docs.sparkSession.sparkContext.broadcast(batch)
            rows = rows.withColumn(
                "best", _update_best_language(col("best"), words, automata)
            )
        best = col("best")
        score = (best.length - best.phrases) / greatest(best.length * best.odds, lit(1))
        return rows.select("row", best.lang.alias("lang_pred"), score.alias("score"))


def count_phrases(
    tables: Sequence[PhraseTable], data: np.ndarray, offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each automaton's phrase counts for the texts in ``data``, delimited by ``offsets``."""
    chunk_counts = -(-np.diff(offsets) // STRETCH_BYTES)
    text_ids = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    starts = (
        offsets[text_ids]
        + (np.arange(len(text_ids)) - lengths_to_offsets(chunk_counts)[text_ids])
        * STRETCH_BYTES
    )
    lengths = np.minimum(offsets[text_ids + 1] - starts, STRETCH_BYTES)
    order = np.argsort(-lengths)
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    sorted_starts = starts[order]
    inverse_order = np.argsort(order)
    columns = [
        data[sorted_starts[:count] + step]
        for step, count in enumerate(active_counts.tolist())
    ]
    continuation_chunks = {
        chunk: memoryview(data[starts[chunk] :][: lengths[chunk]])
        for chunk in np.flatnonzero(starts > offsets[text_ids]).tolist()
    }
    for table in tables:
        phrases, states = (
            array[inverse_order] for array in table.parse(columns, len(text_ids))
        )
        table.repair(continuation_chunks, phrases, states)
        yield np.bincount(text_ids, phrases, len(chunk_counts))


def _sample_per_language(df: DataFrame, count: int) -> DataFrame:
    """Return each language's first ``count`` distinct rows by ``turn``, ranked in ``place``.

    Rows are hashed into ``count`` buckets. If no bucket is empty, the largest bucket minimum is a
    safe cutoff, so only a few rows are shuffled for ranking, even for the most common language.
    """
    buckets = df.groupBy("lang", pmod("draw", lit(count))).agg(
        F.min("turn").alias("turn")
    )
    cutoffs = buckets.groupBy("lang").agg(
        when(F.count("*") == count, F.max("turn")).alias("bar")
    )
    joined = skew_aware_join(
        df, Snapshot(cutoffs), "lang", broadcast_bytes=TEXT_JOIN_BROADCAST_BYTES
    )
    candidates = joined.filter("bar IS NULL OR turn <= bar").distinct()
    return top_k_per_group(candidates, count, ["lang"], ["turn"])


def _update_best_language(best: Column, words: Column, automata: Broadcast) -> Column:
    """Score the broadcast languages and update the running ``best`` prediction."""

    @arrow_udf(_GUESS)
    def update_predictions(predictions: pa.Array, texts: pa.Array) -> pa.Array:
        lang, bits, phrases, odds, _ = (
            field.to_numpy(False) for field in predictions.flatten()
        )
        data, offsets = to_byte_buffer(texts)
        lengths = np.diff(offsets).astype(float)
        counts = count_phrases(
            [PhraseTable(*entry[2:]) for entry in automata.value], data, offsets
        )
        for (name, phrase_bits, *_), lang_phrases in zip(
            automata.value, counts, strict=True
        ):
            lang_bits = lang_phrases * phrase_bits
            is_better = (lang_bits < bits) & (lengths > 0)
            min_bits = np.minimum(lang_bits, bits)
            odds = odds * np.exp2(min_bits - bits) + np.exp2(min_bits - lang_bits)
            lang = np.where(is_better, name, lang)
            phrases = np.where(is_better, lang_phrases, phrases)
            bits = min_bits
        columns = [pa.array(lang, pa.string()), bits, phrases, odds, lengths]
        return pa.StructArray.from_arrays(columns, predictions.type.names)

    # Mark the UDF nondeterministic so that filtering on several fields does not reparse each text.
    return update_predictions.asNondeterministic()(best, words)


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _normalize_words(text: Column) -> Column:
    """Return the lowercased words with one space around each, or "" if there are no letters."""
    padded = concat(lit(" "), lower(text), lit(" "))
    return when(
        _has_letter(text), regexp_replace(padded, r"[^\p{L}\p{M}]+", " ")
    ).otherwise("")
