"""Allow and block lists for URLs: a blocked Bloom filter passes possible hits to an exact join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.session import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEW = 100_000  # verdicts, of some hundred bytes, that go to all tasks at once
SPREAD = 32  # parts of a host's pages where there are more
WORDS = 4  # 64-bit words in a filter block; a key sets two bits in each


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end; A-Z lower-cased."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _masks(key: Column) -> list[Column]:
    """The bits of a key in each word of its block, cut from one 64-bit hash, six bits apiece."""
    bits = F.xxhash64(key, F.lit("bits"))
    one = F.lit(1).cast("long")

    def bit(i: int) -> Column:
        at = F.shiftrightunsigned(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        return F.call_function("shiftleft", one, at)

    return [bit(2 * w).bitwiseOR(bit(2 * w + 1)) for w in range(WORDS)]


def bloom_filter(keys: DataFrame, key: str, blocks: int) -> DataFrame:
    """A blocked Bloom filter as a table of at most ``blocks`` rows: block number and its words."""
    marked = keys.select(
        _block(F.col(key), blocks).alias("block"), *(m.alias(f"w{i}") for i, m in enumerate(_masks(F.col(key))))
    )
    return marked.groupBy("block").agg(*(F.bit_or(f"w{i}").alias(f"w{i}") for i in range(WORDS)))


def possibly_listed(keys: DataFrame, key: str, bloom: DataFrame, blocks: int) -> DataFrame:
    """Rows whose key the filter doesn't rule out. The filter has ``blocks`` rows of 40 bytes at most, so it is broadcast."""
    held = [F.col(f"w{i}").bitwiseAND(m) == m for i, m in enumerate(_masks(F.col(key)))]
    asked = keys.withColumn("block", _block(F.col(key), blocks))
    return asked.join(F.broadcast(bloom), "block").where(reduce(Column.__and__, held)).select(*keys.columns)


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", blocks: int = 1 << 14
) -> DataFrame:
    """Judge every row of ``pages`` by the longest rule that fits its URL.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule fits its
    host and all subdomains if the URL's path starts with the rule's path. URLs under no rule
    are not listed and so allowed. Of two verdicts for one rule, ``block`` holds.

    URLs are judged once for each distinct host and start of path, so that a host with a
    third of all pages costs no more than another; each asks for all rules that could fit it.
    The Bloom filter takes out nearly all that are not listed, the join the rest.

    Returns one row per input row: the id, ``host``, ``path``, ``rule`` (host and path of the
    rule, else null) and ``verdict``. A null URL, or one without ``://``, has an empty host and
    path and is allowed. Repeated rows stay; other columns of ``pages`` are not used.
    """
    listed = (
        rules.select(
            F.translate("host", UPPER, LOWER).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), "verdict"
        )
        .where(F.col("rule_host") != "")
        .groupBy("rule_host", "rule_path")
        .agg(F.max("verdict").alias("verdict"))
        .select(F.concat("rule_host", "rule_path").alias("rule"), "verdict", "rule_host", "rule_path")
    )
    # One number for each length that occurs among the rules' paths, and the labels of the longest host.
    shape = listed.agg(
        F.collect_set(F.length("rule_path")).alias("lengths"), F.max(F.size(F.split("rule_host", r"\."))).alias("labels")
    ).first()
    lengths, most = sorted(shape["lengths"]) or [0], shape["labels"] or 1

    parts = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    parts = parts.withColumn("start", F.substring("path", 1, lengths[-1]))
    labels = F.split("host", r"\.")
    asked = (
        parts.where(F.col("host") != "").select("host", "start").distinct()
        .withColumn("last", F.explode(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most)))))
        .withColumn("length", F.explode(F.array(*map(F.lit, lengths))))
        .where(F.col("length") <= F.length("start"))
        .select(
            "host", "start",
            F.concat(
                F.array_join(F.slice(labels, -F.col("last"), F.col("last")), "."), F.expr("substring(start, 1, length)")
            ).alias("rule"),
        )
    )
    bloom = bloom_filter(listed, "rule", blocks)
    verdicts = stored(
        possibly_listed(asked, "rule", bloom, blocks)
        .join(listed.select("rule", "verdict", F.length("rule_host").alias("host_length")), "rule")
        .groupBy("host", "start")
        .agg(F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), "host_length")).alias("best"))
    )
    if verdicts.count() <= FEW:
        judged = parts.join(F.broadcast(verdicts), ["host", "start"], "left")
    else:
        everywhere = verdicts.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)).cast("array<long>")))
        spread = parts.withColumn("part", F.pmod(F.xxhash64(id_col, "path"), F.lit(SPREAD)))
        judged = spread.join(everywhere, ["host", "start", "part"], "left")
    return judged.select(
        id_col, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict")
    )
