"""URL filtering with allow/block rules, falling back to a GBT classifier on lexical features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    avg,
    coalesce,
    col,
    concat,
    count,
    create_map,
    desc,
    greatest,
    length,
    lit,
    regexp_extract,
    split,
    struct,
    translate,
    when,
)

from landfall.llm.tables import read_table
from landfall.sources.workspace import Workspace

# Each rule is a host, which also matches its subdomains, followed by a path prefix.
CRAWL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

# Hostname keywords that indicate gambling, pharmacy, adult and advertising sites.
JUNK_HOST_WORDS = (
    "casino poker bets betting pills viagra porn xxx ads adserver tracker".split()
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_SUFFIX_SQL = "substring_index(host, '.', -1)"

_ENTROPY_SQL = """aggregate(
    transform(array_distinct(split(url, '')), c -> 1 - length(replace(url, c)) / size),
    0d, (sum, share) -> sum - coalesce(share * log2(share), 0))"""

_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "digit_ratio": "regexp_count(url, '[0-9]') / size",
    "host_hyphens": "regexp_count(host, '-')",
    "entropy": _ENTROPY_SQL,
    "parameters": "regexp_count(regexp_extract(url, '^[^?#]*[?]([^#]*)'), '[^&;]+')",
    "suffix_length": f"length({_SUFFIX_SQL})",
    "extension_length": "length(regexp_extract(substring_index(path, '/', -1), '[.]([^.]*)$'))",
}

# Smoothing prior: the labelled URL count at which a suffix's rate and the global rate weigh equally.
_SUFFIX_PRIOR = 20
_EXAMPLES_PER_TASK = 50_000


def extract_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to a ``/``, ``?`` or ``#``, lowercasing A-Z."""
    host = coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), lit(""))
    return translate(host, ascii_uppercase, ascii_lowercase)


def path_of(url: Column | str) -> Column:
    """Extract the path up to ``?`` or ``#``. Like the host, it is empty for null or no ``://``."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), lit(""))


def apply_rules(urls: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the longest matching ``rule`` and its ``verdict``."""
    dotted_host = concat(lit("."), "host")
    path = col("path")
    rule_matches = [
        when(
            dotted_host.endswith(f".{host}") & path.startswith(slash + path_prefix),
            array(lit(rule), lit(rules[rule])),
        )
        for rule in sorted(rules, key=lambda rule: (-len(rule), rule))
        for host, slash, path_prefix in [rule.partition("/")]
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    parsed = urls.withColumns({"host": extract_host("url"), "path": path_of("url")})
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def extract_lexical_features(urls: DataFrame) -> DataFrame:
    """Return each input ``row`` as a struct, with its URL's ``suffix`` hash and lexical features."""
    url = coalesce("url", lit(""))
    parsed = urls.select(
        struct("*").alias("row"),
        url.alias("url"),
        greatest(length(url), lit(1)).alias("size"),
        extract_host("url").alias("host"),
        path_of("url").alias("path"),
    )
    feature_exprs = (f"double({expr}) AS {name}" for name, expr in _FEATURES.items())
    return parsed.selectExpr(
        "row", f"xxhash64({_SUFFIX_SQL}) AS suffix", *feature_exprs
    )


@dataclass(frozen=True)
class UrlModel:
    """A GBT classifier, with the block rate and relative frequency of the most common host suffixes.

    If ``trees`` is None, every URL is scored with the global ``block_rate``.
    """

    block_rate: float
    suffixes: dict[int, list[float]]
    trees: GBTClassificationModel | None = None

    @classmethod
    def train(
        cls,
        labelled: DataFrame,
        max_examples: int = 200_000,
        max_suffixes: int = 500,
        trees: int = 15,
        max_depth: int = 4,
    ) -> "UrlModel":
        """Train on ``(url, blocked)`` rows, ignoring those with a null label.

        Suffix statistics use all labelled rows. The classifier is fitted on a random sample of at
        most ``max_examples`` rows, and only if both classes are present.
        """
        with Workspace(labelled.sparkSession) as workspace:
            valid = labelled.filter("blocked IS NOT NULL").selectExpr(
                "url", "int(blocked) blocked"
            )
            examples = workspace.store(
                extract_lexical_features(valid).withColumn("label", col("row.blocked"))
            )
            total, rate = examples.agg(count("*"), avg("label")).first()
            if not rate or rate == 1:
                return cls(rate or 0.0, {})
            counts = examples.groupBy("suffix").agg(
                count("*").alias("n"), F.sum("label")
            )
            suffixes = {
                suffix: [
                    (blocked + _SUFFIX_PRIOR * rate) / (n + _SUFFIX_PRIOR),
                    n / total,
                ]
                for suffix, n, blocked in counts.orderBy(desc("n"), "suffix").take(
                    max_suffixes
                )
            }
            sampled = examples.sample(min(1.0, max_examples / total), seed=0).limit(
                max_examples
            )
            train_df = sampled.select(
                "label", cls(rate, suffixes)._vector().alias("features")
            )
            num_partitions = min(total, max_examples) // _EXAMPLES_PER_TASK + 1
            classifier = GBTClassifier(
                maxIter=trees, maxDepth=max_depth, stepSize=0.3, seed=0
            )
            classifier.setParams(minInstancesPerNode=5, checkpointInterval=-1)
            return cls(
                rate,
                suffixes,
                classifier.fit(workspace.store(train_df.repartition(num_partitions))),
            )

    def score(self, urls: DataFrame) -> DataFrame:
        """Add ``block_score``, the predicted probability that ``url`` should be blocked."""
        if self.trees is None:
            return urls.withColumn("block_score", lit(self.block_rate))
        features = extract_lexical_features(urls.drop("block_score"))
        scored = self.trees.transform(
            features.select("row", self._vector().alias("features"))
        )
        return scored.select(
            "row.*", vector_to_array("probability")[1].alias("block_score")
        )

    def _vector(self) -> Column:
        suffix_map = create_map(
            *(lit(part) for item in self.suffixes.items() for part in item)
        )
        suffix_stats = coalesce(suffix_map[col("suffix")], lit([self.block_rate, 0.0]))
        return array_to_vector(concat(array(*_FEATURES), suffix_stats))


def filter_urls(
    urls: DataFrame, rules: Mapping[str, str], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add an 'allow' or 'block' ``verdict`` per ``url``, from a matching rule or else the model.

    Also adds ``host``, ``path``, ``rule`` (null if none matches) and ``block_score``, overwriting
    columns with those names and preserving all others. Rows are classified independently, with no
    length limit, and a null URL is treated as empty. Ties between rules of equal length are broken
    by code point order; a score equal to ``threshold`` is blocked. Empty input returns no rows.
    """
    model_verdict = when(col("block_score") >= threshold, "block").otherwise("allow")
    scored = model.score(apply_rules(urls, rules))
    return scored.withColumn("verdict", coalesce("verdict", model_verdict))


def label_by_host_words(
    urls: DataFrame, keywords: Sequence[str] = JUNK_HOST_WORDS
) -> DataFrame:
    """Generate weak labels for an unlabelled crawl: ``blocked`` if the host contains a keyword.

    Keywords are not features, so the model learns URL structure and can generalize to similar URLs.
    """
    host_words = split(extract_host("url"), "[^a-z]+")
    return urls.select(
        "url", arrays_overlap(host_words, lit(list(keywords))).alias("blocked")
    )


def run_filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page's URL using the crawl rules and a model trained on host keyword labels."""
    urls = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified = filter_urls(
        urls, CRAWL_RULES, UrlModel.train(label_by_host_words(urls))
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )
