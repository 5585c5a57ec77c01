"""Quality rules for documents: simple counts, and bands of n-gram perplexity for each language."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.ngram_model import ORDER, count_grams, publish, score, smooth
from stratus.llm.side_files import freed_shuffles, stored
from stratus.llm.text import map_batches, mix, utf8, window_hashes
from stratus.llm.word_model import TEXTS, WordModel, numbered_words, score_words, train_words
from stratus.workspace import checkpoint_root

SPACES, SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"
FEWEST_WORDS = 50
#: Perplexity bands reach this many interquartile ranges beyond the quartiles of a language.
REACH = 3.0
#: The same for what word order adds to the perplexity, above the upper quartile only.
ORDER_REACH = 2.0


def repeated_words(codes: np.ndarray) -> int:
    """Words inside three-word windows that occur twice or more; ``codes`` has a number for each distinct word."""
    windows = window_hashes(mix(codes.astype(np.uint64)), 3)
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    twice = np.zeros(len(codes) + 2, bool)
    twice[2 : len(windows) + 2] = np.isin(windows, again)
    return int((twice[2:] | twice[1:-1] | twice[:-2]).sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _measure(docs: DataFrame, characters: str, pairs: WordModel, kind: str, order: int) -> DataFrame:
    """Counts and the log-probability of each document; distinct words are scored once for some documents at a time."""

    def measure(batch: pa.RecordBatch) -> dict:
        rows = []
        everything = [t or b"" for t in batch.column(2).to_pylist()]
        for texts in (everything[i : i + TEXTS] for i in range(0, len(everything), TEXTS)):
            words, codes = numbered_words(texts)
            spelling = score(characters, [w.decode() for w in words], order)
            scores = score_words(pairs, words, codes, spelling)
            for raw, found, log_p in zip(texts, codes, scores.tolist()):
                text = raw.decode()
                chars = len(text) - sum(map(text.count, SPACES))
                rows.append((len(found), chars, sum(map(text.count, SYMBOLS)), repeated_lines(raw), repeated_words(found), float(spelling[found].sum()), log_p))
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "spelling", "log_p")
        return {"id": batch.column(0), "lang": batch.column(1), **dict(zip(names, map(list, zip(*rows))))}

    return map_batches(docs, measure, f"id {kind}, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, spelling double, log_p double")


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", reach: float = REACH, order_reach: float = ORDER_REACH, order: int = ORDER) -> DataFrame:
    """Judge every document by fixed rules and by its perplexity among the texts of its language.

    Returns one row for each input row: ``id_col``, ``n_words``, ``word_chars``
    (characters in words), ``n_symbols``, ``n_dup_lines`` (lines equal to an
    earlier one), ``n_repeat_words`` (words in three-word windows that occur
    again), ``base_failed`` (under 50 words, or more than half of them
    repeated), ``log_perplexity`` (per character, of each word after the one before
    it), ``spelling_perplexity`` (of the words alone, by their characters) and
    ``kept``. A document that passes the fixed rules is kept if its spelling lies
    within the band of its language, and if the order of its words does not make
    it less likely than is usual there. No document is rejected for a likely word
    order: texts with many near copies have one. The models and the bands come
    from all documents; the models serve all languages, as texts mix them. Null and empty
    texts have no words and fail; a null language is a language of its own.
    """
    checkpoint_root(docs.sparkSession)
    kind = dict(docs.dtypes)[id_col]
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"), utf8(text_col).alias("_text"))
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    symbols = F.greatest(F.col("word_chars") + F.col("n_words"), F.lit(1))
    with freed_shuffles(docs.sparkSession):
        counts = count_grams(source.select("_text"), order).checkpoint()
        chars = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        rows = _measure(source, publish(stored(smooth(counts, order))), train_words(source.select("_text"), chars), kind, order)
        # Rounding makes equal texts equal, also where a language has no others and its bands no width.
        measured = rows.withColumn("base_failed", failed).withColumns({name: F.round(-F.col(total) / symbols, 9) for name, total in (("log_perplexity", "log_p"), ("spelling_perplexity", "spelling"))}).drop("log_p", "spelling").checkpoint()
    order_cost = F.round(F.col("log_perplexity") - F.col("spelling_perplexity"), 9)
    quartiles = measured.where("NOT base_failed").groupBy("lang").agg(
        *[F.percentile_approx(value, [0.25, 0.75]).alias(name) for value, name in (("spelling_perplexity", "q"), (order_cost, "o"))]
    )
    width = reach * (F.col("q")[1] - F.col("q")[0])
    highest_cost = F.col("o")[1] + order_reach * (F.col("o")[1] - F.col("o")[0])
    bands = quartiles.select("lang", (F.col("q")[0] - width).alias("low"), (F.col("q")[1] + width).alias("high"), highest_cost.alias("highest_cost"))
    within = F.col("spelling_perplexity").between(F.col("low"), F.col("high")) & (order_cost <= F.col("highest_cost"))
    judged = measured.join(bands, "lang", "left").withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(False)))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "log_perplexity", "spelling_perplexity", "kept"]
    return judged.select(F.col("id").alias(id_col), *columns)
