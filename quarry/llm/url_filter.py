"""URLs allowed or blocked by host and path rules, and by two character models where no rule fits.

The models are Markov chains over bytes, one for allowed and one for blocked URLs. Every
byte is a symbol of its own, and contexts reach back as far as the URLs that were seen tell
them apart, up to seven bytes; each context length is smoothed by the next shorter one (Witten-Bell). A URL's score is the difference of its log-likelihoods per
character, and the cut between the classes is calibrated on URLs kept out of training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.sharing import shared
from quarry.llm.words import Block, text_blocks


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

# Bytes of the longest gram: a byte and the seven before it fill a 64-bit number.
LONGEST = 8
# Different URLs with a rule that train the models, at most; each has a few hundred grams of about 60 bytes.
TRAINING_URLS = 50_000
# Widths of the score histogram that sets the cut.
BINS_PER_UNIT = 50


def url_host(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where the URL has no ``://``."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(rules: tuple[Rule, ...], host: Column, path: Column) -> Column:
    """The longest rule that fits as ``struct(rule, verdict)``, or null."""
    fits = [
        F.when(
            ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: (-len(r.host + r.path), r.host + r.path))
    ]
    return F.coalesce(*fits)


def evenly_spelled(url: str) -> Column:
    """The URL with scheme and host in lower case, where case has no meaning; the rest as it is."""
    whole, host = F.coalesce(F.col(url), F.lit("")), url_host(url)
    scheme = F.regexp_extract(whole, r"(?s)^(.*?://)", 1)
    return F.concat(F.lower(scheme), host, F.substr(whole, F.length(scheme) + F.length(host) + 1))


def _grams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the seven before it as one number, the byte itself lowest, and the URL that it stands in."""
    codes = block.data.astype(np.uint64)
    owner = np.repeat(np.arange(len(block.offsets) - 1), np.diff(block.offsets))
    place = np.arange(len(codes)) - block.offsets[owner]
    number = codes.copy()
    for back in range(1, LONGEST):
        number[back:] |= np.where(place[back:] >= back, codes[:-back], np.uint64(0)) << np.uint64(8 * back)
    return number, owner


def _shortened(number: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` bytes of each gram."""
    return number & np.uint64(2 ** (8 * length) - 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocked = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        for block in text_blocks(batch.column(0)):
            number, owner = _grams(block)
            side = blocked[block.first:block.last][owner]
            for length in range(1, LONGEST + 1):
                kinds, which = np.unique(_shortened(number, length), return_inverse=True)
                seen = np.bincount(which, minlength=len(kinds))
                bad = np.bincount(which[side], minlength=len(kinds))
                yield pa.record_batch({
                    "length": np.full(len(kinds), length, np.int32), "number": kinds.view(np.int64), "allowed": seen - bad, "blocked": bad,
                })


@dataclass(frozen=True)
class Grams:
    """Grams of one length and their contexts, both sorted, with counts for allowed (0) and blocked (1) URLs."""

    number: np.ndarray
    seen: np.ndarray
    context: np.ndarray
    total: np.ndarray
    kinds: np.ndarray


def _with_contexts(number: np.ndarray, seen: np.ndarray) -> Grams:
    order = np.argsort(number)
    number, seen = number[order], seen[order]
    context, first = np.unique(number >> np.uint64(8), return_index=True)
    if not len(number):
        return Grams(number, seen, context, seen, seen)
    return Grams(number, seen, context, np.add.reduceat(seen, first), np.add.reduceat((seen > 0).astype(np.int64), first))


def _looked_up(keys: np.ndarray, wanted: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Rows of ``values`` at the ``wanted`` ones of the sorted ``keys``; zeros where a key is missing."""
    if not len(keys):
        return [np.zeros((len(wanted), 2)) for _ in values]
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return [v[at] * (keys[at] == wanted)[:, None] for v in values]


def _gains(model: list[Grams], number: np.ndarray) -> np.ndarray:
    """Log-likelihood of each gram's last byte among allowed URLs less that among blocked ones."""
    chance = np.full((len(number), 2), 1 / 256)
    for length, grams in enumerate(model, 1):
        gram = _shortened(number, length)
        seen, = _looked_up(grams.number, gram, grams.seen)
        total, kinds = _looked_up(grams.context, gram >> np.uint64(8), grams.total, grams.kinds)
        chance = np.where(total > 0, (seen + kinds * chance) / np.maximum(total + kinds, 1), chance)
    return np.log(chance[:, 0]) - np.log(chance[:, 1])


def train_url_model(urls: DataFrame, most: int = TRAINING_URLS) -> list[Grams]:
    """Counts of the grams of each length in ``urls(url, blocked)``, summed by Spark.

    At most ``most`` different URLs are used, chosen by a hash; all their grams are held.
    """
    sample = urls.groupBy("url").agg(F.max("blocked").alias("blocked")).orderBy(F.xxhash64("url"), "url").limit(most)
    counts = sample.mapInArrow(_count, "length int, number long, allowed long, blocked long")
    summed = counts.groupBy("length", "number").agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))
    found = summed.toPandas()  # bounded by the number of training URLs
    lengths, seen = found["length"].to_numpy(), found[["allowed", "blocked"]].to_numpy(np.int64)
    number = found["number"].to_numpy(np.int64).view(np.uint64)
    return [_with_contexts(number[lengths == n], seen[lengths == n]) for n in range(1, LONGEST + 1)]


def score_urls(urls: DataFrame, model: list[Grams], url: str = "url") -> DataFrame:
    """``urls`` with ``score``: above 0 it looks like an allowed URL. Null and empty URLs score 0."""
    trained = shared(urls.sparkSession, model)
    place = urls.columns.index(url)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = trained()
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for block in text_blocks(batch.column(place)):
                number, owner = _grams(block)
                kinds, which = np.unique(number, return_inverse=True)
                total = np.bincount(owner, _gains(grams, kinds)[which], minlength=block.last - block.first)
                scores[block.first:block.last] = total / np.maximum(np.diff(block.offsets), 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, "score"])

    return urls.mapInArrow(score, urls.withColumn("score", F.lit(0.0)).schema)


def calibrated_cut(scored: DataFrame) -> float:
    """The score that best separates ``scored(score, blocked)``, both classes counting alike; 0 without rows.

    It lies midway between the scores on its two sides, so that URLs unlike the known ones fall to the nearer class.
    """
    bins = scored.groupBy(F.floor(F.col("score") * BINS_PER_UNIT).alias("bin"), "blocked").count()
    # Scores are bounded by the models' smoothing, so there are a few thousand bins at most.
    rows = sorted((r["bin"], r["blocked"], r["count"]) for r in bins.collect())
    totals = [max(sum(n for _, b, n in rows if b == side), 1) for side in (False, True)]
    best, cut = 0.0, 0.0
    caught = missed = 0.0
    places = sorted({r[0] for r in rows})
    for at, above in zip(places, [*places[1:], *places[-1:]]):
        caught += sum(n for x, b, n in rows if x == at and b) / totals[1]
        missed += sum(n for x, b, n in rows if x == at and not b) / totals[0]
        if caught - missed > best:
            best, cut = caught - missed, (at + 1 + max(above, at + 1)) / 2 / BINS_PER_UNIT
    return cut


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "page_id", url: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row of ``pages``.

    The longest fitting rule decides. URLs with a rule train the two models,
    but for a fifth chosen by hash, which sets the cut. URLs without a rule
    are allowed when they score at or above the cut. Null URLs have an empty host and path.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url).cast("string").alias("url"))
    rows = rows.select("*", url_host("url").alias("host"), url_path("url").alias("path"))
    rows = rows.withColumn("spelled", evenly_spelled("url")).withColumn("fit", fitting_rule(rules, F.col("host"), F.col("path")))
    known = rows.where(F.col("fit").isNotNull()).select(
        F.col("spelled").alias("url"), (F.col("fit.verdict") == "block").alias("blocked"), (F.pmod(F.xxhash64("url"), F.lit(5)) == 0).alias("kept_out")
    )
    model = train_url_model(known.where("not kept_out"))
    cut = calibrated_cut(score_urls(known.where("kept_out"), model).select("score", "blocked"))
    scored = score_urls(
        rows.select("page_id", "spelled", "host", "path", F.col("fit.rule").alias("rule"), F.col("fit.verdict").alias("ruled")), model, "spelled"
    )
    return scored.select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("score") >= cut, "allow").otherwise("block")).alias("verdict"), "score",
    )


def run_judge_urls(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on every URL of the ``pages`` table in folder ``root``."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"))
