"""URL filter: host and path rules, and a logistic regression for every other URL.

The regression reads hashed character n-grams of the host and the path. It is
trained from a small table of labelled URLs.
"""

from __future__ import annotations

import string
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.common import read

BUCKETS = 1 << 16
# A rule is a host and the start of a path. It covers the host's subdomains too.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

# Labelled URLs to start from: names typical of spam and of ordinary sites, invented for training.
BLOCKED_NAMES = """
casino-royal online-casino live-casino grand-casino slots-online mega-slots poker-room video-poker best-bets bets-today
sports-betting betting-tips bet-bonus lottery-win win-prizes jackpot-city roulette-pro diet-pills pills-online
buy-viagra cheap-meds cheap-loans online-pharmacy pharmacy-discount payday-loans fast-loans easy-credit replica-watches
cheap-watches free-porn porn-tube xxx-videos adult-cams hot-singles escort-girls crack-download warez-keygen free-spins
free-followers crypto-profit earn-money-fast get-rich-quick banner-ads ads-server popup-ads ads-network click-tracker
pixel-track track-clicks link-farm content-farm click-farm spam-links mail-spam spam-blast malware-drop phishing-login
""".split()
ALLOWED_NAMES = """
daily-news city-library weather travel-notes garden-club history-museum science-journal recipes football-league
open-source-docs music-school physics-forum health-center university local-council book-reviews photography
math-lessons bird-watching farm-shop organic-farm railway-track running-track race-track loads-of-maps free-library language-course railway-fans poetry theatre software-blog data-report energy-research
the-other-side thunder another-thing nation-and-region this-that theory thinking anderson hering nothing within
thinner something center planet student parent together weather-station northern thursday authentic wealth
old-houses village-stories city-archives natural-sciences stone-bridges local-voices churches theses clothes themes
mothers brothers world-maps film-reviews car-repair bike-routes school-news town-hall art-gallery chess-club tea-house
family-history wood-craft home-garden river-walks mountain-huts choir-practice food-market night-sky sea-birds
web-design game-design data-science public-transport city-council medical-journal credit-union sports-club
""".split()


def seed_urls() -> list[tuple[str, int]]:
    """(url, 1 for blocked) for every name, under a few domains and paths."""
    forms = ["http://www.{}.example.com/en/12", "https://{}.example.org/fr/3456.html", "https://m.{}.example.net/de/789/", "http://blog.{}.example.com/es/42"]
    return [(f.format(n), y) for names, y in ((BLOCKED_NAMES, 1), (ALLOWED_NAMES, 0)) for n in names for f in forms]


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without it."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def ngrams(host: str, path: str) -> np.ndarray:
    """Buckets of the different character n-grams (3 to 5) of both parts, each part's apart."""
    found = {f"{kind}{part[i:i + n]}" for kind, part in (("h", f"^{host}$"), ("p", f"^{path}$")) for n in (3, 4, 5) for i in range(len(part) - n + 1)}
    return np.unique([zlib.crc32(g.encode("utf-8", "replace")) % BUCKETS for g in found]).astype(np.int64)


def train_urls(labelled: DataFrame, most_rows: int = 2000, steps: int = 400, ridge: float = 1e-3) -> np.ndarray:
    """One weight per bucket, with the intercept last, from at most ``most_rows`` rows of ``url`` and ``blocked``."""
    rows = labelled.select(host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), "blocked").limit(most_rows).collect()
    weights = np.zeros(BUCKETS + 1)
    if not rows:
        return weights
    grams = [ngrams(r.host, r.path) for r in rows]
    row = np.repeat(np.arange(len(rows)), list(map(len, grams)))
    column = np.concatenate(grams)
    value = 1 / np.sqrt(np.maximum([len(g) for g in grams], 1))[row]
    y = np.array([r.blocked for r in rows], float)
    for _ in range(steps):
        z = np.bincount(row, value * weights[column], len(rows)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - y
        weights[:-1] -= 20 * (np.bincount(column, value * error[row], BUCKETS) / len(rows) + ridge * weights[:-1])
        weights[-1] -= error.mean()
    return weights


def block_probability(spark: SparkSession, host: Column, path: Column, weights: np.ndarray) -> Column:
    """The trained probability that a URL should be blocked. A URL without host and path has that of the intercept."""
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        trained = shared.value
        z = []
        for h, p in zip(hosts.to_pylist(), paths.to_pylist()):
            at = ngrams(h, p)
            z.append(trained[at].sum() / np.sqrt(max(len(at), 1)) + trained[-1])
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(z, float), -30, 30))))

    return score(host, path)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        of, _, start = rule.partition("/")
        fits.append(F.when(((host == of) | host.endswith(f".{of}")) & path.startswith(f"/{start}"), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that decides (or null) and the ``verdict``.

    Where no rule fits, the regression decides. A null URL, or one without
    ``://``, has an empty host and path.
    """
    weights = train_urls(labelled)
    parts = pages.withColumn("host", host(F.col("url"))).withColumn("path", path(F.col("url")))
    decided = parts.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    learned = F.when(block_probability(pages.sparkSession, F.col("host"), F.col("path"), weights) >= 0.5, "block").otherwise("allow")
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()])
    return decided.withColumn("verdict", F.coalesce(by_rule, learned))


def url_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the URL of every page of ``folder``."""
    labelled = spark.createDataFrame(seed_urls(), "url string, blocked int")
    return judge_urls(read(spark, folder, "pages").select("page_id", "url"), labelled).drop("url")
