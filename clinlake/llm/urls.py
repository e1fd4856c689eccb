"""URL allowlists and blocklists, stored in a trie of reversed host labels and path segments.

A lookup takes one step per host label and path segment, regardless of the number of rules, and requires no shuffle.
Rule sets too large to broadcast stay in a DataFrame and are joined on each URL's host suffixes and path prefixes.
"""

from __future__ import annotations

import itertools
import re
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    least,
    left,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    regexp_extract,
    sequence,
    size,
    some,
    split,
    struct,
    transform,
    translate,
    when,
)

from clinlake.llm.rows import join_results, text_bytes, with_struct_fields
from clinlake.operators.columns import project
from clinlake.operators.joins import lookup_join
from clinlake.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Broadcast threshold for the trie, measured as total rule text. This fits about half a million hostnames.
MAX_RULE_BYTES = 10 * 2**20

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_HOST_AND_PATH = re.compile(_URL_PATTERN.encode())
_RESULT_COLUMNS = ("host", "path", "rule", "verdict")

# A trie node is a dict from host label or path segment to child node, plus two sentinel keys. _PATHS points to a
# host's path subtrie. _ENDINGS holds rules that end in a prefix of the next segment, keyed by length, then by prefix.
_PATHS, _ENDINGS = 0, 1


class Rule(NamedTuple):
    """A rule matching `host` and its subdomains when the URL path starts with `path`. An empty host matches all."""

    verdict: str
    host: str
    path: str = ""


def _build_trie(rules: Iterable[Rule]) -> dict:
    root: dict = {}
    for rule in rules:
        host = rule.host.encode().lower()
        path = rule.path.encode()
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}: {rule}")
        node = root
        *segments, last_segment = path.split(b"/")
        for key in (
            *reversed(host.split(b".") if host else ()),
            _PATHS,
            *segments,
            _ENDINGS,
            len(last_segment),
        ):
            node = node.setdefault(key, {})
        name = (host + path).decode()
        entry = (len(name), len(host), rule.verdict == BLOCK, name, rule.verdict)
        node[last_segment] = max(entry, node.get(last_segment, entry))
    return root


def _walk_trie(node: dict | None, keys: Iterable[bytes]) -> Iterator[dict]:
    """Yield `node` and each descendant along `keys`, stopping at the first missing key."""
    for key in itertools.chain(keys, [None]):
        if node is None:
            return
        yield node
        node = node.get(key)


def _find_matching_rules(trie: dict, host: bytes, path: bytes) -> Iterator[tuple]:
    segments = path.split(b"/")
    for host_node in _walk_trie(trie, reversed(host.split(b"."))):
        for path_node, segment in zip(
            _walk_trie(host_node.get(_PATHS), segments), segments
        ):
            for length, rules_by_prefix in path_node.get(_ENDINGS, {}).items():
                if entry := rules_by_prefix.get(segment[:length]):
                    yield entry


def _classify_url(
    trie: dict, url: bytes, default: str
) -> tuple[str, str, str | None, str]:
    match = _HOST_AND_PATH.search(url)
    host, path = (match[1].lower(), match[2]) if match else (b"", b"")
    *_, rule, verdict = max(
        _find_matching_rules(trie, host, path), default=(None, default)
    )
    return host.decode(errors="replace"), path.decode(errors="replace"), rule, verdict


def _classify_by_trie(
    rows: DataFrame, rules: Iterable[Rule], url: str, default: str
) -> DataFrame:
    broadcast_trie = rows.sparkSession.sparkContext.broadcast(_build_trie(rules))

    def classify_batch(urls: pa.Array) -> pa.Array:
        results = [
            _classify_url(broadcast_trie.value, url_bytes, default)
            for url_bytes in urls.to_pylist()
        ]
        return pa.array(
            results, pa.struct([(name, pa.string()) for name in _RESULT_COLUMNS])
        )

    classify_udf = arrow_udf(
        classify_batch, ", ".join(f"{name} string" for name in _RESULT_COLUMNS)
    )
    return with_struct_fields(rows, classify_udf(text_bytes(url)), _RESULT_COLUMNS)


def _lowercase_ascii(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _parse_host_and_path(url: str) -> Column:
    utf8_url = make_valid_utf8(text_bytes(url).cast("string"))
    host, path = (regexp_extract(utf8_url, _URL_PATTERN, group) for group in (1, 2))
    return struct(_lowercase_ascii(host).alias("host"), path.alias("path"))


def _classify_by_join(
    rows: DataFrame, rules: DataFrame, url: str, default: str
) -> DataFrame:
    """Classify URLs by joining their host suffixes and path prefixes with the rules.

    Both lookup joins are many-to-one, so neither a hot host nor a host with many rules causes join fan-out.
    """
    max_depth = rules.agg(F.max(size(split("host", r"\.")))).first()[0]
    path_lengths = rules.groupBy("host").agg(
        collect_set(F.length("path")).alias("lengths")
    )
    depths = sequence(lit(0), least(size(split("key.host", r"\.")), lit(max_depth)))
    suffixes = transform(
        depths,
        lambda n: call_function("substring_index", col("key.host"), lit("."), -n),
    )
    hosts = rows.select(_parse_host_and_path(url).alias("key")).select(
        "key", explode(suffixes).alias("host")
    )

    candidates = lookup_join(hosts, path_lengths, "host", "inner").select(
        "key", "host", explode("lengths").alias("length")
    )
    prefixes = candidates.filter(col("length") <= F.length("key.path")).withColumn(
        "path", left("key.path", "length")
    )
    matches = lookup_join(prefixes, rules, ["host", "path"], "inner").withColumn(
        "rule", concat("host", "path")
    )
    longest_match = max_by(
        struct("rule", "verdict"), struct(F.length("rule"), F.length("host"))
    )
    best_matches = (
        matches.groupBy("key").agg(longest_match.alias("best")).select("key", "best.*")
    )

    parsed = with_struct_fields(rows, _parse_host_and_path(url), ("host", "path"))
    classified = join_results(parsed, struct("host", "path"), best_matches)
    return classified.withColumn("verdict", coalesce("verdict", lit(default)))


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by host and path and materialize the result. Block takes precedence over allow."""
    non_null_rules = rules.dropna(subset=["verdict", "host"])
    if invalid_rule := non_null_rules.filter(
        ~col("verdict").isin(ALLOW, BLOCK)
    ).first():
        raise ValueError(f"a verdict is {ALLOW} or {BLOCK}: {invalid_rule}")
    host, path = (make_valid_utf8(coalesce(name, lit(""))) for name in ("host", "path"))
    verdict = (
        when(some(col("verdict") == BLOCK), BLOCK).otherwise(ALLOW).alias("verdict")
    )
    deduped = (
        project(
            non_null_rules, verdict="verdict", host=_lowercase_ascii(host), path=path
        )
        .groupBy("host", "path")
        .agg(verdict)
    )
    return materialize(deduped.select(*Rule._fields), "url-rules")


def classify_urls(
    rows: DataFrame,
    rules: Iterable[Rule] | DataFrame,
    url: str = "url",
    default: str = ALLOW,
    max_rule_bytes: int = MAX_RULE_BYTES,
) -> DataFrame:
    """Add each URL's `host`, `path`, best matching `rule` (the rule's host and path concatenated) and `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased. The path runs from there
    to the next `?` or `#`. Both are empty if the URL is null or has no `://`. The longest matching rule applies, with
    ties broken by longer host, then block over allow. If no rule matches, `rule` is null and the verdict is
    `default`. Rows are classified independently, including duplicates.

    `rules` may also be a DataFrame with the fields of `Rule`, where a null path is treated as empty and rows with a
    null verdict or host are ignored. Rule sets larger than `max_rule_bytes` are joined rather than broadcast, with
    identical results.
    """
    if not isinstance(rules, DataFrame):
        rule_list = list(rules)
        if (
            sum(len((rule.host + rule.path).encode()) for rule in rule_list)
            <= max_rule_bytes
        ):
            return _classify_by_trie(rows, rule_list, url, default)
        rules = rows.sparkSession.createDataFrame(
            rule_list, "verdict string, host string, path string"
        )
    deduped_rules = _deduplicate_rules(rules)
    if (
        deduped_rules.agg(F.sum(octet_length(concat("host", "path")))).first()[0] or 0
    ) <= max_rule_bytes:
        return _classify_by_trie(
            rows, itertools.starmap(Rule, deduped_rules.collect()), url, default
        )
    return _classify_by_join(rows, deduped_rules, url, default)
