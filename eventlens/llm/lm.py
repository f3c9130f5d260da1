"""Score documents by how much more they read like good text than like all text.

Two character n-gram models of the same order, smoothing and vocabulary are counted: one
over the target documents, one over the whole corpus.  A document's score is the mean, over
its characters, of the loss under the corpus model less the loss under the target model.
Every n-gram has an exact count of its own, so the models grow with the corpus's distinct
n-grams.  Only the longest ones are counted: they hold the shorter ones, and decide the loss.
The models stay tables.  Texts are scored in blocks, each beside the n-grams that it uses.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.sources.storage import job_dir

ORDER = 5
#: Weight of the next shorter n-gram's probability, in observations.
BACKOFF = 4
MODELS = ("corpus", "target")
#: Characters of the texts in a block, which holds one text at least.
BLOCK = 8_000_000
#: Stands before every text; UTF-8 never has this byte.
START = b"\xff" * (ORDER - 1)


def _grams(texts: list[str | None], size: int = BLOCK) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """The n-gram that ends at each byte of the lower-cased texts, as a number, in chunks of about ``size`` bytes.

    Yields which texts a chunk holds, their n-grams in a row, and how many each text has.
    """
    first, chunk, length = 0, [], 0
    for i, text in enumerate(texts, 1):
        chunk.append((text or "").lower().encode("utf-8", "surrogatepass"))
        length += len(chunk[-1])
        if length >= size or i == len(texts):
            raw = np.frombuffer(START + START.join(chunk), np.uint8)
            code = np.zeros(len(raw) - len(START), np.int64)
            for n in range(ORDER):
                code = (code << 8) | raw[n : n + len(code)]
            yield slice(first, i), code[raw[len(START) :] != START[0]], np.array([len(t) for t in chunk])
            first, chunk, length = i, [], 0


def _in_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        length = batch["text"].str.len().fillna(0).astype("int64")
        first = uuid.uuid4().int >> 66
        yield batch.assign(block=first + length.cumsum() // BLOCK)


def count_ngrams(docs: DataFrame, *by: str) -> DataFrame:
    """``gram``, ``corpus`` and ``target``: how often it occurs in all texts and in those with ``is_target``.

    With ``by``, one column of whole numbers, each of its values has counts of its own.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, rows in batch.groupby(list(by)) if by else [((), batch)]:
                good = rows["is_target"].eq(True).to_numpy(bool)
                for part, grams, lengths in _grams(rows["text"].tolist()):
                    seen, n = np.unique(grams << 1 | np.repeat(good[part], lengths), return_counts=True)
                    yield pd.DataFrame({"gram": seen >> 1, "corpus": n, "target": n * (seen & 1)}).assign(**dict(zip(by, key)))

    names = [*by, "gram"]
    parts = docs.select("text", "is_target", *by).mapInPandas(count, "gram long, corpus long, target long" + "".join(f", {b} long" for b in by))
    return parts.groupBy(names).agg(*(F.sum(m).alias(m) for m in MODELS))


def ngram_losses(counts: DataFrame) -> DataFrame:
    """``gram`` with the bits that its last byte takes under each model, as ``corpus_loss`` and ``target_loss``.

    An n-gram's probability leans on that of the one without its first byte.  So the models are
    built from single bytes up; each n-gram meets at most 256 others that share all but one byte.
    """
    shorter = None
    for n in range(1, ORDER + 1):
        ending = F.col("gram").bitwiseAND((1 << 8 * n) - 1)
        seen = counts.groupBy(ending.alias("gram")).agg(*(F.sum(m).alias(m) for m in MODELS))
        context = Window.partitionBy(F.shiftright("gram", 8))
        seen = seen.select("*", *(F.sum(m).over(context).alias(f"{m}_among") for m in MODELS))
        if shorter is None:
            seen = seen.select("*", *(F.lit(1 / 256).alias(f"{m}_p") for m in MODELS))
        else:
            seen = seen.withColumn("shorter", F.col("gram").bitwiseAND((1 << 8 * (n - 1)) - 1)).join(shorter, "shorter")
        p = {m: (F.col(m) + BACKOFF * F.col(f"{m}_p")) / (F.col(f"{m}_among") + BACKOFF) for m in MODELS}
        shorter = seen.select(F.col("gram").alias("shorter"), *(p[m].alias(f"{m}_p") for m in MODELS))
    return shorter.select(F.col("shorter").alias("gram"), *((-F.log2(f"{m}_p")).cast("float").alias(f"{m}_loss") for m in MODELS))


def score_likeness(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, both losses in bits, and ``score``, their difference.

    ``target_ids`` has the ``doc_id`` of the good documents.  Higher scores read more like
    them.  Empty and NULL texts have no losses and no score.  Every row is scored and
    counted, repeated or not; other columns are ignored.
    """
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "likeness")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    known = target_ids.select("doc_id").where("doc_id is not null").distinct().withColumn("is_target", F.lit(True))
    # The ids grow with the corpus, so they are never sent whole to every task.
    marked = docs.select("doc_id", "text").join(known.hint("merge"), "doc_id", "left")
    # Small partitions are read together, as many small blocks would list most n-grams again and again.
    length = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    marked = marked.coalesce(1 + length // BLOCK)
    # Written once: a repeated task would name its blocks anew.
    texts = written(marked.mapInPandas(_in_blocks, f"doc_id {kind}, text string, is_target boolean, block long"), "texts")
    used = written(count_ngrams(texts, "block"), "ngrams")
    losses = ngram_losses(used.groupBy("gram").agg(*(F.sum(m).alias(m) for m in MODELS)))
    needed = used.select("block", "gram").join(losses, "gram")

    def score(rows: pd.DataFrame, ngrams: pd.DataFrame) -> pd.DataFrame:
        ngrams = ngrams.sort_values("gram")
        known, losses = ngrams["gram"].to_numpy(), ngrams[["corpus_loss", "target_loss"]].to_numpy()
        out = []
        for part, grams, lengths in _grams(rows["text"].tolist(), BLOCK // 8):
            total = np.zeros((len(grams) + 1, 2))
            np.cumsum(losses[np.searchsorted(known, grams)], axis=0, dtype=np.float64, out=total[1:])
            ends = np.cumsum(lengths)
            mean = (total[ends] - total[ends - lengths]) / np.where(lengths, lengths, np.nan)[:, None]
            out.append(pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[part], "n_bytes": lengths, "corpus_loss": mean[:, 0], "target_loss": mean[:, 1]}))
        return pd.concat(out)

    scored = texts.select("block", "doc_id", "text").groupBy("block").cogroup(needed.groupBy("block")).applyInPandas(
        score, f"doc_id {kind}, n_bytes long, corpus_loss double, target_loss double"
    )
    return scored.withColumn("score", F.col("corpus_loss") - F.col("target_loss"))
