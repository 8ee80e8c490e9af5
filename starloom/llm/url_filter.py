"""URL allowlist and blocklist filtering with a blocked Bloom filter and an exact hash join.

Rules and blocklisted URLs are normalised to canonical join keys, the *entries*. Each page generates the few
candidate keys that could match it. A bounded-size Bloom filter (Putze, Sanders and Singler, 2007) drops most
candidates before the shuffle, so only possible matches reach the exact join with the list. The list itself
may therefore be far too large to broadcast. Everything is implemented with column expressions.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    decode,
    explode,
    expr,
    greatest,
    left,
    length,
    lit,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from starloom.llm.frames import named
from starloom.operators.joins import lookup
from starloom.session import materialized

ALLOW, BLOCK = "allow", "block"
# A block is one cache line of eight words, and an entry sets one bit in each, for a false positive rate of about 0.1%.
BLOCK_WORDS, ENTRIES_PER_BLOCK = 8, 32
# Cap the filter at 32 MB. A longer list only sends more false positives to the exact join.
MAX_BLOCKS = 1 << 19
MAX_BROADCAST_BYTES = 8 << 20
ENTRY_OVERHEAD_BYTES = 64

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters used only for visitor tracking.
_TRACKING_PARAM_PATTERN = "^(utm_[a-z]+|gclid|fbclid)(=|$)"
# Parts that do not affect host identity: credentials, trailing dots and default HTTP(S) ports.
_HOST_STRIP_PATTERN = r"(?s)\A.*@|(?<!\.)\.*+(:(80|443)?)?\z"
# The characters that mean the same whether or not they are percent-encoded (RFC 3986, section 2.3).
_UNRESERVED_PATTERN = "[A-Za-z0-9._~-]"
# Suffix for blocklist entries. It cannot occur in a host, path or query, so they never collide with rules.
_EXACT_MATCH_MARKER = "#"


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text after the first ``://``, up to ``/``, ``?`` or ``#``; empty if absent."""
    return _ascii_lower(_extract_url_part(url, 1))


def path_of(url: Column) -> Column:
    """Return the URL path: the text after the host, up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical URL (host, path and sorted query), or null if there is no host.

    Removes the scheme, credentials, ports 80 and 443, trailing host dots, tracking parameters and fragment.
    Percent escapes, and ``.`` and ``..`` in the path, are normalised as in RFC 3986, section 6.2.2.
    """
    host = regexp_replace(extract_host(url), _HOST_STRIP_PATTERN, "")
    path = _remove_dot_segments(_normalize_percent_encoding(path_of(url)))
    params = split(_normalize_percent_encoding(_extract_url_part(url, 3)), "&")
    filtered_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = nullif(array_join(sort_array(filtered_params), "&"), lit(""))
    return when(host != "", concat_ws("?", concat(host, path), query))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, blocklist: DataFrame | None = None
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, its best matching ``rule`` and the resulting ``verdict``.

    A rule matches its host and all subdomains by path prefix. The longest rule wins; ties go to the longer
    host, then to ``block`` over ``allow``. A page with no matching rule has a null ``rule``, and is blocked
    if its canonical URL is on the blocklist and allowed otherwise.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Duplicate rows are preserved.
    A rule without a host or a verdict is ignored, and one without a path matches every path.

    Args:
        pages: Rows with ``url``. Their other columns are carried through a join, so leave out large ones.
        rules: Rows with ``host``, ``path`` and ``verdict``.
        blocklist: Rows with ``url``.
    """
    entries = materialized(_entries(rules, blocklist))
    # The number of distinct shapes is bounded by the maximum host label count times the maximum path length.
    num_entries, size_bytes, shapes = entries.agg(
        count("*"),
        F.sum(octet_length("entry") + ENTRY_OVERHEAD_BYTES),
        collect_set("shape"),
    ).first()

    url = coalesce(col("url").cast("string"), lit(""))
    original_row = struct(*map(named, pages.columns)).alias("rest")
    parsed = pages.select(
        url.alias("url"),
        extract_host(url).alias("host"),
        path_of(url).alias("path"),
        original_row,
    )
    rule_keys = [
        concat(substring_index("host", ".", -depth), left("path", lit(n)))
        for depth, n in shapes
    ]
    blocklist_keys = (
        []
        if blocklist is None
        else [concat(canonicalize_url(col("url")), lit(_EXACT_MATCH_MARKER))]
    )
    candidates = parsed.select(
        "url",
        explode(array(*rule_keys, *blocklist_keys).cast("array<string>")).alias(
            "entry"
        ),
    )

    build_side = (
        broadcast(entries)
        if (size_bytes or 0) <= MAX_BROADCAST_BYTES
        else entries.hint("shuffle_hash")
    )
    num_blocks = min(num_entries // ENTRIES_PER_BLOCK + 1, MAX_BLOCKS)
    matches = lookup(
        apply_bloom_filter(candidates, entries, num_blocks),
        build_side,
        "entry",
        "inner",
    )
    is_rule = col("shape").isNotNull()
    precedence = struct(
        is_rule,
        length("entry"),
        "shape",
        when(is_rule, col("entry")).alias("rule"),
        "verdict",
    )
    verdicts = (
        matches.groupBy("url")
        .agg(F.max(precedence).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )

    added_columns = ["host", "path", "rule", "verdict"]
    passthrough_columns = (
        named("rest", name)
        for name in pages.columns
        if name.lower() not in added_columns
    )
    return (
        lookup(parsed, verdicts, "url")
        .fillna(ALLOW, "verdict")
        .select(*passthrough_columns, *added_columns)
    )


def apply_bloom_filter(
    candidates: DataFrame, entries: DataFrame, num_blocks: int
) -> DataFrame:
    """Keep rows whose ``entry`` passes a Bloom filter of ``entries``: all true matches plus any false positives."""
    block = pmod(xxhash64("entry"), lit(num_blocks)).alias("block")
    pattern = xxhash64("entry", lit("bits")).alias("pattern")
    masks = {
        f"word_{n}": expr(f"shiftleft(1L, int(shiftright(pattern, {6 * n}) & 63))")
        for n in range(BLOCK_WORDS)
    }
    bloom = (
        entries.select(block, pattern)
        .groupBy("block")
        .agg(*(bit_or(masks[word]).alias(word) for word in masks))
    )
    probed = candidates.select("*", block, pattern).join(broadcast(bloom), "block")
    return probed.filter(
        reduce(and_, (masks[word].bitwiseAND(col(word)) != 0 for word in masks))
    ).select(*candidates.columns)


def _entries(rules: DataFrame, blocklist: DataFrame | None) -> DataFrame:
    """Return each distinct ``entry`` with its ``verdict`` and, for rules, ``shape`` (host label count, path length)."""
    path = coalesce("path", lit(""))
    valid_rules = rules.filter(
        (col("host") != "")
        & col("verdict").isin(ALLOW, BLOCK)
        & path.rlike(r"\A(/|\z)")
    )
    shape = struct(
        size(split("host", r"\.")).alias("depth"), length(path).alias("chars")
    )
    entries = valid_rules.select(
        concat(_ascii_lower(col("host")), path).alias("entry"),
        "verdict",
        shape.alias("shape"),
    )
    if blocklist is not None:
        blocklist_entries = blocklist.select(
            concat(canonicalize_url(col("url")), lit(_EXACT_MATCH_MARKER)),
            lit(BLOCK),
            lit(None),
        )
        entries = entries.union(blocklist_entries).filter("entry IS NOT NULL")
    return entries.groupBy("entry", "shape").agg(F.max("verdict").alias("verdict"))


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase all other escapes."""

    def normalize_escape(chunk: Column) -> Column:
        digits = regexp_extract(chunk, r"\A%(\p{XDigit}{2})", 1)
        character = decode(unhex(digits), "ISO-8859-1")
        escape = when(character.rlike(_UNRESERVED_PATTERN), character).otherwise(
            concat(lit("%"), upper(digits))
        )
        return when(digits == "", chunk).otherwise(
            concat(escape, substr(chunk, lit(4)))
        )

    return array_join(transform(split(text, "(?=%)"), normalize_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    """Resolve dot segments right to left, each ``..`` dropping a preceding segment. An empty path becomes ``/``."""

    def fold_segment(acc: Column, segment: Column) -> Column:
        skip_count = greatest(acc.owed + when(segment == "..", 1).otherwise(-1), lit(0))
        keep_segment = (segment != "..") & (acc.owed == 0)
        tail = when(keep_segment, concat(lit("/"), segment, acc.tail)).otherwise(
            acc.tail
        )
        return struct(skip_count.alias("owed"), tail.alias("tail"))

    # A path ending in a dot segment refers to a directory, so add a trailing slash.
    segments = split(substr(regexp_replace(path, r"(/\.\.?)\z", "$1/"), lit(2)), "/")
    initial = struct(lit(0), lit("")).cast("struct<owed: int, tail: string>")
    return aggregate(reverse(array_remove(segments, ".")), initial, fold_segment).tail


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group), lit(""))


def _ascii_lower(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
