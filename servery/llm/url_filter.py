"""Classify URLs using a small set of host and path rules and a block list of any size.

The block list is summarized in a blocked Bloom filter (Putze, Sanders and Singler, 2007): a URL sets one bit
in each of the eight words of a single 512-bit block, so a probe is one lookup. The filter is capped in size
and broadcast. Only pages that match it are shuffled, into an exact hash join with the block list that removes
false positives. A list that exceeds the filter's capacity increases the shuffle but does not affect accuracy.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servery.functions.sql import exprs, first_true_name, literal, matches, translate
from servery.llm.frames import materialize, pack_columns, unpack_columns

# Query parameters that track the traffic source and do not identify a page.
TRACKING_PARAMETERS = ("utm_[a-z]+", "fbclid", "gclid", "msclkid")

_BLOCK_WORDS = 8
_BLOCK_BYTES = 8 * _BLOCK_WORDS
_URL_PATTERN = literal("://([^/?#]*)([^?#]*)[?]?([^#]*)")


@dataclass(frozen=True)
class Rule:
    """An allow or block rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter with `blocks` blocks. `words` has one row per block with at least one bit set."""

    blocks: int
    words: DataFrame

    @classmethod
    def of(
        cls, keys_df: DataFrame, key_col: str, bits_per_key: int, max_bytes: int
    ) -> "BloomFilter":
        required_blocks = math.ceil(keys_df.count() * bits_per_key / 8 / _BLOCK_BYTES)
        num_blocks = max(1, min(required_blocks, max_bytes // _BLOCK_BYTES))
        word_aggs = [
            f"bit_or({_bloom_bit_mask(word)}) AS word_{word}"
            for word in range(_BLOCK_WORDS)
        ]
        return cls(
            num_blocks,
            materialize(
                _with_bloom_hashes(keys_df, key_col, num_blocks)
                .groupBy("block")
                .agg(*exprs(*word_aggs))
            ),
        )

    def probe(self, df: DataFrame, key_col: str) -> DataFrame:
        """Add a `possible` column that is false only if the row's key is definitely not in the filter."""
        all_bits_set = " AND ".join(
            f"(word_{word} & {_bloom_bit_mask(word)}) != 0"
            for word in range(_BLOCK_WORDS)
        )
        probed_df = _with_bloom_hashes(df, key_col, self.blocks).join(
            F.broadcast(self.words), "block", "left"
        )
        return probed_df.selectExpr(
            *df.columns,
            f"coalesce({key_col} IS NOT NULL AND {all_bits_set}, false) AS possible",
        )


def classify_urls(
    pages_df: DataFrame,
    block_list_df: DataFrame,
    rules: Sequence[Rule] = (),
    bits_per_url: int = 12,
    max_filter_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `canonical_url` and `listed` for each page's `url`.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches, a page is
    blocked when its canonical URL equals that of a `url` in `block_list_df`, and allowed otherwise. A null URL
    or one without `://` has an empty host and path and no canonical form: such pages are allowed, and such
    block list entries are ignored, as are duplicates. An empty list blocks nothing; empty input returns no rows.
    """
    canonical_expr = f"{canonical_url('url')} AS canonical"
    blocked_urls_df = materialize(
        block_list_df.selectExpr(canonical_expr).distinct()
    ).filter("canonical IS NOT NULL")
    bloom = BloomFilter.of(blocked_urls_df, "canonical", bits_per_url, max_filter_bytes)

    parsed_df = pack_columns(
        pages_df,
        f"{url_host('url')} AS host",
        f"{url_path('url')} AS path",
        canonical_expr,
    )
    probed_df = bloom.probe(parsed_df, "canonical")
    lookup_df = blocked_urls_df.selectExpr("canonical", "true AS listed").hint(
        "shuffle_hash"
    )
    joined_df = probed_df.filter("possible").join(lookup_df, "canonical", "left")
    checked_df = joined_df.unionByName(
        probed_df.filter("NOT possible"), allowMissingColumns=True
    )

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    with_rule_df = checked_df.selectExpr(
        "*",
        f"{first_true_name({rule.name: _matches_rule(rule) for rule in sorted_rules})} AS rule",
    )
    rule_verdict = (
        translate("rule", {rule.name: rule.verdict for rule in reversed(sorted_rules)})
        if rules
        else "NULL"
    )
    return unpack_columns(
        with_rule_df,
        host="host",
        path="path",
        rule="rule",
        verdict=f"coalesce({rule_verdict}, IF(listed, 'block', 'allow'))",
        canonical_url="canonical",
        listed="listed IS NOT NULL",
    )


def url_host(url: str) -> str:
    """Return SQL for the text between the first `://` and the path, query or fragment, with A-Z lowercased."""
    return f"translate({_extract_url_part(url, 1)}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def url_path(url: str) -> str:
    return _extract_url_part(url, 2)


def canonical_url(url: str) -> str:
    """Return SQL that normalizes a URL to its canonical form, or to null if it has no host.

    Normalization strips the scheme, user info, `www.`, default port, repeated or trailing slashes, tracking
    parameters and fragment, and sorts the remaining query parameters.
    """
    host = f"regexp_replace({url_host(url)}, {literal(r'^(.*@)?(www[.])?|[.]?(:80|:443)?\z')}, '')"
    path = f"regexp_replace({url_path(url)}, {literal(r'/(?=/|\z)')}, '')"
    is_ignored = matches("parameter", f"|({'|'.join(TRACKING_PARAMETERS)})(=.*)?")
    query = f"array_join(sort_array(filter(split({_extract_url_part(url, 3)}, '&'), parameter -> NOT {is_ignored})), '&')"
    return f"concat(nullif({host}, ''), {path}, coalesce(concat('?', nullif({query}, '')), ''))"


def _extract_url_part(url: str, group_index: int) -> str:
    return f"regexp_extract(coalesce({url}, ''), {_URL_PATTERN}, {group_index})"


def _matches_rule(rule: Rule) -> str:
    return f"endswith(concat('.', host), {literal('.' + rule.host)}) AND startswith(path, {literal(rule.path)})"


def _with_bloom_hashes(df: DataFrame, key_col: str, num_blocks: int) -> DataFrame:
    return df.selectExpr(
        "*",
        f"pmod(xxhash64({key_col}), {num_blocks}) AS block",
        f"xxhash64(1, {key_col}) AS bits",
    )


def _bloom_bit_mask(word_index: int) -> str:
    """Return SQL for a key's bit mask in one word of its block, derived from six bits of its second hash."""
    return f"shiftleft(1L, CAST(shiftright(bits, {6 * word_index}) & 63 AS int))"
