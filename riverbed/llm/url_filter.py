"""URL filtering: rules for hosts and paths, then a list of URLs behind a blocked Bloom filter.

The list may be large and few pages are on it. Each listed URL sets a few bits
in one 64-bit block of a filter with a fixed number of blocks. Pages whose
bits are not all set are surely not listed and need no shuffle; the others meet
the list in an exact join, which removes false positives. A longer list only
raises the number of pages that are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKS = 1 << 18  # 2 MB of bits, enough for some two million URLs
BITS = 4

RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The host with A-Z in lower case; empty without ``://`` or for a null."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """The path up to a query or fragment; empty without ``://`` or for a null."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One form for addresses of the same page, null for a null.

    Scheme, ``www.`` and ``m.``, a slash at the end, the fragment and tracking
    parameters are left out; other parameters are sorted.
    """
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda part: ~part.rlike("^(utm_[^=]*|ref)(=|$)|^$")))
    host = F.regexp_replace(url_host(url), r"^(www|m)\.", "")
    path = F.regexp_replace(url_path(url), "/+$", "")
    return F.when(url.isNotNull(), F.concat(host, path, F.lit("?"), F.array_join(kept, "&")))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; nulls if none does.

    A rule such as ``example.org/en/`` fits the host and its subdomains if the
    path starts with the rule's. Rules are written by people, so they are few.
    """
    rule = verdict = F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        domain, slash, start = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _block(url: Column) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(BLOCKS))


def _mask(url: Column) -> Column:
    picked = F.xxhash64(F.lit("bits"), url)
    mask = F.lit(0).cast("long")
    for bit in range(BITS):
        place = F.shiftrightunsigned(picked, 6 * bit).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return mask


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every page.

    ``pages`` needs ``page_id`` and ``url``, ``listed`` the ``url`` of blocked
    pages in any form; other columns are ignored. The longest fitting rule
    decides. Without one, a page is blocked if its canonical URL is listed. A
    null URL has an empty host and path and is allowed. Rows repeated in
    ``pages`` are judged each; repeated, null or missing list entries do no harm.
    """
    blocked = listed.select(canonical_url(F.col("url")).alias("listed_url")).where("listed_url is not null").distinct()
    filled = blocked.groupBy(_block(F.col("listed_url")).alias("filled")).agg(F.bit_or(_mask(F.col("listed_url"))).alias("bits"))

    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = judged.select("*", rule.alias("rule"), verdict.alias("verdict"), canonical_url(F.col("url")).alias("canonical"))
    tested = judged.join(F.broadcast(filled), _block(F.col("canonical")) == F.col("filled"), "left")
    mask = _mask(F.col("canonical"))
    possible = F.coalesce(F.col("verdict").isNull() & (F.col("bits").bitwiseAND(mask) == mask), F.lit(False))

    columns = ["page_id", "host", "path", "rule"]
    sure = tested.where(~possible).select(*columns, F.coalesce("verdict", F.lit("allow")).alias("verdict"))
    checked = tested.where(possible).join(blocked.hint("shuffle_hash"), F.col("canonical") == F.col("listed_url"), "left")
    found = F.when(F.col("listed_url").isNotNull(), "block").otherwise("allow")
    return sure.union(checked.select(*columns, found.alias("verdict")))
