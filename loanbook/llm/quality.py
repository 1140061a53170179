"""Score text quality with a short list of weighted rules.

Shallow trees are grown over text statistics; every path from a root to a
node is a rule such as "few letters and many signs".  A logistic regression
with a lasso penalty weighs the rules and drops most of them.  What is left is
compiled into one Spark column expression, so scoring needs no model library.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.storage import stored


def statistics(text: Column | str = "text") -> dict[str, Column]:
    """What the rules can ask about a text; null counts as empty."""
    t = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    without = lambda pattern: F.length(F.regexp_replace(t, pattern, ""))
    chars = F.length(t)
    share = lambda n, of: F.coalesce(n / F.nullif(of, F.lit(0)), F.lit(0.0))
    letters = chars - without(r"\p{L}+")
    spaces = chars - without(r"\s+")
    words = F.size(F.split(F.trim(t), r"\s+"))
    lines = F.split(t, "\n")
    return {
        "chars": F.log1p(chars),
        "word_length": share(chars - spaces, words),
        "letters": share(letters, chars),
        "capitals": share(chars - without(r"\p{Lu}+"), letters),
        "digits": share(chars - without(r"\d+"), chars),
        "stops": share(chars - without(r"[.,;:]+"), words),
        "signs": share(chars - without(r"[^\p{L}\d\s.,;:]+"), words),
        "line_length": F.log1p(share(chars, F.size(lines))),
        "different_lines": share(F.size(F.array_distinct(lines)), F.size(lines)),
    }


@dataclass(frozen=True)
class Condition:
    statistic: str
    limit: float
    above: bool

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value > self.limit if self.above else value <= self.limit


Rule = tuple[Condition, ...]


@dataclass
class RuleModel:
    base: float
    rules: dict[Rule, float]

    def score(self) -> Column:
        """Probability of good quality, over the columns of :func:`statistics`."""
        weighted = [F.when(_all(rule), F.lit(w)).otherwise(F.lit(0.0)) for rule, w in self.rules.items()]
        return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, weighted, F.lit(self.base))))


def _all(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, (c.column() for c in rule))


def _rules(node, names: list[str], path: Rule = ()) -> list[Rule]:
    """The conjunctions that lead to the nodes below a tree node."""
    if node.numDescendants() == 0:
        return [path] if path else []
    split = node.split()
    name, limit = names[split.featureIndex()], float(split.threshold())
    below = _rules(node.leftChild(), names, (*path, Condition(name, limit, False)))
    above = _rules(node.rightChild(), names, (*path, Condition(name, limit, True)))
    return ([path] if path else []) + below + above


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, trees: int = 12, depth: int = 3, penalty: float = 0.002,
        key: str = "doc_id", text: str = "text", label: str = "quality", seed: int = 7) -> RuleModel:
    """Learn from the whole texts of at most ``max_rows`` labelled rows, chosen by a hash of the key.

    Null labels are left out.  With one label only, or none, the model is the
    share of good rows (one half without any) and has no rules.
    """
    chosen = labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("double").alias("label"))
    chosen = chosen.orderBy(F.xxhash64(key), key, "label").limit(max_rows)
    columns = statistics(text)
    rows = stored(docs.join(chosen, key).select("label", *(c.alias(n) for n, c in columns.items())), "quality-training")
    n, good = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, n):
        return RuleModel(0.0 if not n else 5.0 if good else -5.0, {})
    names = list(columns)
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="all" if len(names) < 4 else "onethird",
                                    minInstancesPerNode=max(1, int(n) // 1000)).fit(vectors)
    rules = list(dict.fromkeys(r for tree in forest.trees for r in _rules(tree._java_obj.rootNode(), names)))
    if not rules:
        return RuleModel(0.0, {})
    flags = rows.select("label", F.array(*(_all(r).cast("double") for r in rules)).alias("rules"))
    from pyspark.ml.functions import array_to_vector

    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=50).fit(flags.select("label", array_to_vector("rules").alias("features")))
    weights = {r: float(w) for r, w in zip(rules, lasso.coefficients.toArray()) if w}
    return RuleModel(float(lasso.intercept), weights)


def score(docs: DataFrame, model: RuleModel, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with ``score`` (0 to 1, higher: better) and ``predicted`` (1 from 0.5 on)."""
    columns = statistics(text)
    kept = [c for c in docs.columns if c not in (text, "score", "predicted")]
    own = docs.select(F.struct(*kept).alias("_row"), *(c.alias(n) for n, c in columns.items()))
    scored = own.select("_row", model.score().alias("score"))
    return scored.select("_row.*", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
