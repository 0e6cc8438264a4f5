"""Match URLs against allow and block rules using a memory-mapped array of sorted digests.

Spark hashes and sorts the rules into a single file. Each executor memory-maps it, so its workers
share one copy and load only the memory pages they access. A URL's candidate rule keys are hashed
and looked up by binary search, and each hit is verified against the stored string.
"""

import string
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    regexp_extract,
    shiftright,
    size,
    split,
    translate,
    xxhash64,
)

from chirptally.llm.arrays import Ragged
from chirptally.llm.batches import to_valid_utf8, with_arrow_columns
from chirptally.plans.columns import quoted
from chirptally.plans.joins import fits_broadcast, join_lookup
from chirptally.plans.staging import StagedResult, stage
from chirptally.sources.folders import write_shared_file

ALLOW, BLOCK = "allow", "block"

# The seed used by Spark's xxhash64 function.
_SEED = 42

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    url_col: str = "url",
    digest_bits: int = 64,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, matching ``rule`` (null if none) and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The
    path continues up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule
    matches its host and all subdomains by path prefix; a null path is treated as empty. The longest
    rule takes precedence, with ties going to the longer host and then to ``block``. Unmatched URLs
    get the ``default`` verdict. Rules are deduplicated, and those that lack a host, have an unknown
    verdict or can never match are ignored. Duplicate pages get identical results.

    The digest file is built only if the rules fit the broadcast threshold; otherwise a join is used.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW} or {BLOCK}")
    url = coalesce(to_valid_utf8(url_col), lit(""))
    host = regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)
    parsed = pages.withColumns(
        {
            "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
        }
    )
    valid_rules = stage(
        _filter_valid_rules(rules), labels=F.max(size(split("host", r"\.")))
    )
    max_labels = valid_rules.metrics["labels"] or 1
    # Each rule produces two entries: one for the rule and one for its host.
    if fits_broadcast(pages.sparkSession, 2 * valid_rules.size):
        classified = _match_by_digest(
            parsed, valid_rules.frame, max_labels, digest_bits
        )
        valid_rules.release()
    else:
        classified = _match_by_join(parsed, valid_rules, max_labels)
    return classified.withColumn("verdict", coalesce("verdict", lit(default)))


class DigestArray:
    """A memory-mapped file of ``(digest, key, verdict, path_lengths)`` entries sorted by digest."""

    def __init__(self, path: str, digest_bits: int) -> None:
        self.entries = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self._digests = self.entries["digest"].to_numpy()
        self._shift = 64 - digest_bits

    def find(self, keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the keys that were found and the indices of their entries."""
        hashes = (xxhash.xxh64_intdigest(key, _SEED) for key in keys)
        digests = (
            np.fromiter(hashes, np.uint64, len(keys)).view(np.int64) >> self._shift
        )
        pending = np.arange(len(keys))
        lookup_keys = pa.array(keys, self.entries["key"].type)
        positions = np.searchsorted(self._digests, digests)
        found = np.zeros(len(keys), bool)
        while len(pending):
            pending = pending[positions[pending] < len(self._digests)]
            pending = pending[self._digests[positions[pending]] == digests[pending]]
            stored_keys = self.entries["key"].take(positions[pending])
            found[pending] = pc.equal(stored_keys, lookup_keys.take(pending)).to_numpy(
                zero_copy_only=False
            )
            # On a hash collision, probe the next entry.
            pending = pending[~found[pending]]
            positions[pending] += 1
        return np.flatnonzero(found), positions[found]

    def best_rules(
        self, hosts: list[str], paths: list[str], max_labels: int
    ) -> pa.Array:
        """Return the entry index of each URL's best matching rule, or null if none matches.

        ``max_labels`` is the maximum number of domain labels in any rule's host.
        """
        suffixes_by_url = [_get_domain_suffixes(host, max_labels) for host in hosts]
        domains = [domain for suffixes in suffixes_by_url for domain in suffixes]
        url_indices = np.repeat(
            np.arange(len(hosts)), [len(suffixes) for suffixes in suffixes_by_url]
        )
        domain_hits, entries = self.find(domains)
        # A host's entry lists its rules' path lengths, so only those prefixes are looked up.
        lengths = Ragged.of_lists(self.entries["path_lengths"].take(entries))
        candidates = np.repeat(domain_hits, lengths.lengths)
        keys = [
            domains[i] + paths[url_indices[i]][:length]
            for i, length in zip(candidates, lengths.values)
        ]
        key_hits, entries = self.find(keys)
        is_rule = (
            self.entries["verdict"]
            .take(entries)
            .is_valid()
            .to_numpy(zero_copy_only=False)
        )
        ranked = sorted(
            (
                len(keys[i]),
                len(domains[candidates[i]]),
                url_indices[candidates[i]],
                entry,
            )
            for i, entry in zip(key_hits[is_rule], entries[is_rule])
        )
        best_matches = {url_index: entry for *_, url_index, entry in ranked}
        return pa.array(map(best_matches.get, range(len(hosts))), pa.int64())


def _get_domain_suffixes(host: str, max_labels: int) -> list[str]:
    labels = host.rsplit(".", max_labels)[-max_labels:]
    return [".".join(labels[start:]) for start in range(len(labels))]


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    host = translate(
        to_valid_utf8("host"), string.ascii_uppercase, string.ascii_lowercase
    )
    path = coalesce(to_valid_utf8("path"), lit(""))
    return (
        rules.select(host.alias("host"), path.alias("path"), "verdict")
        .filter(col("verdict").isin(ALLOW, BLOCK))
        .filter("host != '' AND NOT contains(host, '/') AND left(path, 1) IN ('', '/')")
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
    )


def _match_by_digest(
    parsed: DataFrame, rules: DataFrame, max_labels: int, digest_bits: int
) -> DataFrame:
    spark = parsed.sparkSession
    rule_entries = rules.selectExpr(
        "concat(host, path) AS key", "verdict", "int(NULL) AS length"
    )
    entries = (
        rule_entries.union(rules.selectExpr("host", "string(NULL)", "length(path)"))
        .groupBy("key")
        .agg(
            F.max("verdict").alias("verdict"),
            collect_set("length").alias("path_lengths"),
        )
        .withColumn("digest", shiftright(xxhash64("key"), 64 - digest_bits))
        .orderBy("digest")
        .toArrow()
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, entries.schema) as writer:
        columns = [column.combine_chunks() for column in entries.columns]
        writer.write_batch(pa.record_batch(columns, schema=entries.schema))
    file_path = write_shared_file(
        spark, "url-rules", ".arrow", sink.getvalue().to_pybytes()
    )
    spark.sparkContext.addFile(file_path)
    file_name = PurePosixPath(file_path).name

    def match_batch(hosts: pa.Array, paths: pa.Array) -> list[pa.Array]:
        digest_array = DigestArray(SparkFiles.get(file_name), digest_bits)
        best_matches = digest_array.best_rules(
            hosts.to_pylist(), paths.to_pylist(), max_labels
        )
        return [
            digest_array.entries["key"].take(best_matches),
            digest_array.entries["verdict"].take(best_matches),
        ]

    return with_arrow_columns(
        parsed, [col("host"), col("path")], match_batch, "rule STRING, verdict STRING"
    )


def _match_by_join(
    parsed: DataFrame, rules: StagedResult, max_labels: int
) -> DataFrame:
    domains_expr = (
        f"transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n))"
    )
    distinct_urls = parsed.select("host", "path").distinct()
    candidates = distinct_urls.withColumn(
        "domain", explode(array_distinct(expr(domains_expr)))
    )
    lengths = rules.frame.selectExpr(
        "host AS domain", "length(path) AS length"
    ).distinct()
    prefixes = join_lookup(candidates, lengths, ["domain"], rules.size).withColumn(
        "rule", expr("concat(domain, left(path, length))")
    )
    rule_lookup = rules.frame.selectExpr("concat(host, path) AS rule", "verdict")
    best_matches = stage(
        join_lookup(prefixes, rule_lookup, ["rule"], rules.size)
        .groupBy("host", "path")
        .agg(
            expr(
                "max_by(struct(rule, verdict), struct(length(rule), length(domain))) AS best"
            )
        )
        .select("host", "path", "best.*")
    )
    pages = parsed.drop("rule", "verdict")
    classified = join_lookup(
        pages, best_matches.frame, ["host", "path"], best_matches.size, "left"
    )
    output_cols = parsed.withColumns({"rule": lit(None), "verdict": lit(None)}).columns
    return classified.select(*map(quoted, output_cols))
