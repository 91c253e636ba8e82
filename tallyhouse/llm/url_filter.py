"""Rule-based URL classification, falling back to a per-host tree of path templates.

The tree is built level by level, for all hosts at once, using only aggregate counts:

1. Numbers and ids within a segment are replaced with ``{n}`` and ``{id}``.
2. Low-frequency segments under a node are collapsed into one wildcard branch, ``{*}``.
3. Branches whose bad-label rate does not differ significantly from that of the sibling with the
   most labels are merged with it into ``{any}``, and their subtrees are merged in turn.

A template is rejected if its bad-label rate, smoothed towards a prior, reaches a threshold.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    lit,
    regexp_replace,
    replace,
    size,
    split,
    sqrt,
    struct,
    when,
)

from tallyhouse.llm.frames import stored
from tallyhouse.llm.urls import extract_host, extract_path
from tallyhouse.operators.rows import enable_skew_join

ALLOW, BLOCK = "allow", "block"

# Matches a UUID, or a whole word of eight or more hex digits with both letters and numbers.
_ID_PATTERN = (
    r"(?i)\b([0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"
    r"|(?=[0-9]*[a-f])(?=[a-f]*[0-9])[0-9a-f]{8,})\b"
)
_NODE_KEY_COLUMNS = ["host", "template"]


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        """Return whether the rule matches the ``host`` and ``path`` columns."""
        host_matches = concat(lit("."), "host").endswith(f".{self.host}")
        return host_matches & col("path").startswith(self.path)


@dataclass(frozen=True)
class TemplateTree:
    """Builds and scores path templates.

    A segment stays literal if it appears in at least ``min_urls`` URLs. Branches with at least
    ``min_labels`` labels each are merged unless their two-proportion z-score exceeds ``max_z``.
    Segments beyond ``depth`` are collapsed into one branch, ``{**}``. A template's purity is its
    bad-label rate, smoothed towards ``prior`` with ``smoothing`` pseudo-counts. The template is
    rejected if its purity is at least ``reject_purity``.
    """

    min_urls: int = 5
    min_labels: int = 5
    max_z: float = 2.0
    depth: int = 8
    smoothing: float = 4.0
    prior: float = 0.5
    reject_purity: float = 0.75

    def fit(self, urls: DataFrame) -> DataFrame:
        """Return the ``template``, ``labels`` and ``purity`` per ``host`` and path ``shape``."""
        shapes = stored(
            urls.groupBy("host", "shape")
            .agg(
                count("*").alias("urls"),
                count("bad").alias("labels"),
                count_if("bad").alias("bad"),
            )
            .withColumn("template", lit(""))
        )
        segments = split("shape", "/")
        max_path_depth = shapes.agg(F.max(size(segments) - 1)).first()[0] or 0
        for level in range(1, min(max_path_depth, self.depth) + 1):
            shapes = stored(
                self._grown(shapes.withColumn("segment", get(segments, level)))
            )
        suffix = when(size(segments) - 1 > self.depth, "/{**}").otherwise("")
        shapes = shapes.withColumn("template", concat("template", suffix))

        purity = (col("bad") + self.smoothing * self.prior) / (
            col("labels") + self.smoothing
        )
        templates = _aggregate_counts(shapes, _NODE_KEY_COLUMNS).select(
            *_NODE_KEY_COLUMNS, "labels", purity.alias("purity")
        )
        return shapes.select(*_NODE_KEY_COLUMNS, "shape").join(
            enable_skew_join(templates), _NODE_KEY_COLUMNS
        )

    def _grown(self, shapes: DataFrame) -> DataFrame:
        """Extend the template of each shape that has a ``segment`` at this level."""
        children = _aggregate_counts(
            shapes.filter("segment IS NOT NULL"), [*_NODE_KEY_COLUMNS, "segment"]
        )
        is_literal = col("urls") >= self.min_urls
        children = children.withColumn(
            "branch", when(is_literal, col("segment")).otherwise("{*}")
        )
        branches = _aggregate_counts(children, [*_NODE_KEY_COLUMNS, "branch"]).filter(
            col("labels") >= self.min_labels
        )
        top_branches = branches.groupBy(_NODE_KEY_COLUMNS).agg(
            F.max(struct("labels", "bad", "branch")).alias("leader")
        )
        similar_branches = branches.join(
            enable_skew_join(top_branches), _NODE_KEY_COLUMNS
        ).filter((col("branch") != col("leader.branch")) & self._like_leader())
        branch_to_merge = explode(array("branch", "leader.branch")).alias("branch")
        merged = similar_branches.select(
            *_NODE_KEY_COLUMNS, branch_to_merge, lit("{any}").alias("merged")
        ).distinct()
        segment_mapping = children.join(
            enable_skew_join(merged), [*_NODE_KEY_COLUMNS, "branch"], "left"
        ).select(
            *_NODE_KEY_COLUMNS, "segment", coalesce("merged", "branch").alias("step")
        )
        mapped_shapes = shapes.join(
            enable_skew_join(segment_mapping), [*_NODE_KEY_COLUMNS, "segment"], "left"
        )
        extended = mapped_shapes.withColumn(
            "template", concat_ws("/", "template", "step")
        )
        return extended.drop("segment", "step")

    def _like_leader(self) -> Column:
        n_bad, n_labels = col("bad"), col("labels")
        top_n_bad = col("leader.bad")
        top_n_labels = col("leader.labels")
        pooled_rate = (n_bad + top_n_bad) / (n_labels + top_n_labels)
        standard_error = sqrt(
            pooled_rate * (1 - pooled_rate) * (1 / n_labels + 1 / top_n_labels)
        )
        return (
            F.abs(n_bad / n_labels - top_n_bad / top_n_labels)
            <= self.max_z * standard_error
        )


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule] = (), tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Classify rows of ``page_id``, ``url`` and ``bad`` (a boolean label, null if unknown).

    The longest match in ``rules`` takes precedence, with ties going to the first. If no rule
    matches, the URL is blocked when its template is rejected. Returns ``page_id``, ``host``,
    ``path``, ``rule``, ``verdict``, and the ``template`` with its ``labels`` and ``purity``.

    Null URLs and URLs without ``://`` have an empty host and path and are classified as one group.
    Templates without labels are allowed. Duplicate rows are each counted and get the same verdict.
    Other columns are ignored, and empty input produces an empty result.
    """
    parsed = pages.select(
        "page_id",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        "bad",
    )
    urls = stored(parsed.withColumn("shape", _normalise_path("path")))
    rule_matches = [
        when(rule.fits(), array(lit(str(rule)), lit(rule.verdict)))
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    is_rejected = (col("labels") > 0) & (col("purity") >= tree.reject_purity)
    return urls.join(tree.fit(urls), ["host", "shape"]).select(
        "page_id",
        "host",
        "path",
        best_match[0].alias("rule"),
        coalesce(best_match[1], when(is_rejected, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        "template",
        "labels",
        "purity",
    )


def _aggregate_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    return counts.groupBy(keys).agg(
        *(F.sum(name).alias(name) for name in ("urls", "labels", "bad"))
    )


def _normalise_path(path_col: str) -> Column:
    """Replace ids and numbers in a path with placeholders and drop empty segments."""
    escaped = replace(regexp_replace(path_col, r"/(?=/|\z)", ""), lit("{"), lit("{{"))
    return regexp_replace(regexp_replace(escaped, _ID_PATTERN, "{id}"), "[0-9]+", "{n}")
