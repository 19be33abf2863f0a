"""Find personal data in texts: email and IP addresses, card and phone numbers.

Strict formats are always reported.  Besides, loose generators propose spans
that look like personal data written another way: an address with "(at)", a
phone number without its plus, a card number next to other numbers.  Any part
of a run of numbers that begins and ends with whole groups of digits is
proposed, so proposals overlap.  Boosted trees score them by their shape and
what stands around them, and of those that overlap the best is kept.

The trees learn from proposals that meet a strict span.  What makes a span
strict, a plus or a valid run as a whole, isn't among the features.  Each
kind's threshold is set on texts the trees haven't seen.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.tables import staged

KINDS = ("email", "ip", "card", "phone")
#: Strict formats.  Runs of characters are taken whole and from their start, so long ones cost no more than their length.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Where candidates are found: something at something, and runs of digits with usual separators, which may have an extension.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]++(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]++)++",
    "number": r"(?<![0-9A-Za-z])[+(]?[0-9](?:[ ().:/-]{0,2}[0-9]){8,}+(?=x[0-9]|[^A-Za-z]|$)",
}
HINTS = r"(?i)(phone|tel|call|fax|mobile|card|visa|account|mail|contact|address|host|ip)[^A-Za-z]{0,8}$"
#: Runs of numbers that are something else: dates and times.
DATES = r"(?<![0-9])([12][0-9]{3}[-/.][0-9]{1,2}[-/.][0-9]{1,2}|[0-9]{1,2}[-/.][0-9]{1,2}[-/.][12][0-9]{3}|[0-9]{1,2}:[0-9]{2})(?![0-9])"
#: A card number on its own; if its check digit is wrong, no part of it is personal data.
CARD_SHAPE = r"^[0-9]{4}([ -][0-9]{4}){3}$"
#: Digits of the longest card number, and digits of a country code with what is written around it.
MOST_DIGITS, COUNTRY_CODE = 19, 5
#: The share of right ones that a threshold lets through.
PRECISION = 0.99
TREES, DEPTH = 5, 3


def matches(values: Column, gaps: Column) -> Column:
    """Matches of a pattern as start and end in code points, the value, and what stands next to it.

    ``values`` are the matches in a text and ``gaps`` what stands between
    them, before the first and after the last.
    """
    steps = F.zip_with(F.slice(gaps, 1, F.size(values)), values, lambda g, v: F.struct(F.length(g).alias("gap"), F.length(v).alias("own")))
    none = F.array().cast("array<int>")
    starts = F.aggregate(
        steps, F.struct(F.lit(0).alias("at"), none.alias("starts")),
        lambda acc, s: F.struct((acc["at"] + s["gap"] + s["own"]).alias("at"), F.concat(acc["starts"], F.array(acc["at"] + s["gap"])).alias("starts")),
        lambda acc: acc["starts"])
    zipped = F.arrays_zip(starts.alias("start"), values.alias("value"), F.slice(gaps, 1, F.size(values)).alias("before"), F.slice(gaps, 2, F.size(values)).alias("after"))
    kept = F.transform(zipped, lambda m: F.struct(
        m["start"].alias("start"), (m["start"] + F.length(m["value"])).alias("end"), m["value"].alias("value"),
        F.right(m["before"], F.lit(24)).alias("before"), F.left(m["after"], F.lit(1)).alias("after")))
    return kept


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits ends in the right check digit."""
    backwards = F.reverse(digits)

    def part(i: Column) -> Column:
        doubled = (F.ascii(F.substr(backwards, i, F.lit(1))) - 48) * (F.when(i % 2 == 0, 2).otherwise(1))
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1))), F.lit(0), lambda total, i: total + part(i)) % 10 == 0


def _in_range(value: Column) -> Column:
    """Whether every part of a dotted number is at most 255."""
    return F.forall(F.split(value, r"\."), lambda p: F.lpad(F.ltrim(p, F.lit("0")), 3, "0") <= "255") & F.forall(
        F.split(value, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))) <= 3)


def _valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        return _in_range(value)
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _spans_of(kind: str) -> Column:
    """The strict spans of one kind, as kind number, start and end."""
    valid = F.filter(matches(F.col(f"_{kind}_values"), F.col(f"_{kind}_gaps")), lambda m: _valid(kind, m["value"]))
    return F.transform(valid, lambda m: F.struct(F.lit(KINDS.index(kind)).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))


def _groups(run: Column) -> Column:
    """A run of numbers with its groups of digits, and whether it is known to be something else."""
    value = run["value"]
    failed = value.rlike(CARD_SHAPE) & ~luhn(_digits(value))
    return F.struct(
        run["start"].alias("start"), run["before"].rlike(HINTS).alias("hint"), (failed | value.rlike(DATES)).alias("refuted"),
        matches(F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0)), F.split(value, "[0-9]+", -1)).alias("groups"))


def _parts(run: Column) -> Column:
    """All series of neighbouring groups with as many digits as a phone or card number has.

    A single group is only taken for a card number: without separators, a
    phone number looks like any other.
    """
    groups = run["groups"]

    def digits(part: Column) -> Column:
        return F.array_join(F.transform(part, lambda g: g["value"]), "")

    def from_group(i: Column) -> Column:
        longer = F.transform(F.sequence(F.lit(1), F.least(F.lit(MOST_DIGITS), F.size(groups) - i + 1)), lambda n: F.slice(groups, i, n))
        known = F.transform(longer, lambda part: F.struct(part.alias("groups"), digits(part).alias("digits")))
        return F.filter(known, lambda part: F.length(part["digits"]).between(9, MOST_DIGITS))

    parts = F.flatten(F.transform(F.sequence(F.lit(1), F.size(groups)), from_group))
    return F.filter(parts, lambda p: ((F.size(p["groups"]) > 1) & (F.length(p["digits"]) <= 15)) | ((F.length(p["digits"]) >= 13) & luhn(p["digits"])))


def _number(run: Column, part: Column) -> Column:
    """A part of a run as a candidate, without its label."""
    groups, n = part["groups"], F.length(part["digits"])
    first, last = groups[0], F.element_at(groups, -1)
    sizes = F.transform(groups, lambda g: F.length(g["value"]))
    between = F.array_join(F.transform(F.slice(groups, 2, MOST_DIGITS), lambda g: g["before"]), "")
    features = [
        n, F.size(groups), F.array_max(sizes), F.array_min(sizes), F.element_at(sizes, -1), *(between.contains(mark) for mark in " -.:/"),
        run["hint"], F.lit(0)]
    return F.struct(
        F.when((n >= 13) & luhn(part["digits"]), KINDS.index("card")).otherwise(KINDS.index("phone")).alias("kind"),
        (run["start"] + first["start"] - first["before"].rlike(r"[+(]$").cast("int")).alias("start"), (run["start"] + last["end"]).alias("end"),
        F.array(*(f.cast("double") for f in features)).alias("features"), run["refuted"].alias("refuted"))


def _address(m: Column) -> Column:
    """An email address as a candidate.  Its features are the same however its marks are written."""
    features = [*[F.lit(0)] * 10, m["before"].rlike(HINTS), F.lit(1)]
    return F.struct(F.lit(KINDS.index("email")).alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
                    F.array(*(f.cast("double") for f in features)).alias("features"), F.lit(False).alias("refuted"))


def _labelled(c: Column) -> Column:
    """A candidate with its label: 1 if it is what a strict span says, 0 if it contradicts one or is refuted, else null.

    A phone number is right with and without its country code.
    """
    def same(s: Column) -> Column:
        spare = F.when(c["kind"] == KINDS.index("phone"), COUNTRY_CODE).otherwise(0)
        return (s["kind"] == c["kind"]) & (s["end"] == c["end"]) & (c["start"] - s["start"]).between(F.lit(0), spare)

    meets = F.exists("_strict", lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))
    label = F.when(meets, F.exists("_strict", same).cast("int")).when(c["refuted"], 0)
    return F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end"), c["features"].alias("features"), label.alias("label"))


def proposed(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``_strict`` spans and ``_candidates``; both may overlap."""
    body = F.coalesce(F.col(text), F.lit(""))
    patterns = STRICT | {f"loose_{name}": pattern for name, pattern in LOOSE.items()}
    none = F.array().cast("array<string>")
    found = (
        docs.withColumns({f"_{name}_values": F.regexp_extract_all(body, F.lit(pattern), F.lit(0)) for name, pattern in patterns.items()})
        .withColumns({f"_{name}_gaps": F.when(F.size(f"_{name}_values") > 0, F.split(body, pattern, -1)).otherwise(none) for name, pattern in patterns.items()})
        .withColumn("_strict", F.concat(*map(_spans_of, KINDS)))
        .withColumn("_candidates", _candidates())
    )
    return found.drop(*(f"_{name}_{part}" for name in patterns for part in ("values", "gaps")))


def _candidates() -> Column:
    addresses = F.transform(matches(F.col("_loose_email_values"), F.col("_loose_email_gaps")), _address)
    runs = F.transform(matches(F.col("_loose_number_values"), F.col("_loose_number_gaps")), _groups)
    numbers = F.flatten(F.transform(runs, lambda run: F.transform(_parts(run), lambda part: _number(run, part))))
    return F.transform(F.concat(addresses, numbers), _labelled)


def _tree(node, features: Column) -> Column:
    """A fitted decision tree as an expression."""
    if not hasattr(node, "leftChild") or node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(features[split.featureIndex()] <= float(split.threshold()), _tree(node.leftChild(), features)).otherwise(_tree(node.rightChild(), features))


def fitted(proposals: DataFrame, text: str = "text"):
    """A function that scores a candidate, or gives null below its kind's threshold, learnt from those whose case is clear.

    Candidates count once for each different text, and equal features are
    learnt from together, so all take part.  With clear cases of one sort
    only, or none, there is nothing to tell apart and every score is null.
    """
    clear = proposals.select(F.xxhash64(text).alias("text"), F.explode("_candidates").alias("c")).select("text", "c.*").where("label is not null").distinct()
    cases = staged(clear.groupBy("kind", "label", "features", (F.pmod("text", F.lit(4)) == 0).alias("unseen")).agg(F.count(F.lit(1)).alias("n")), "pii-cases")
    if cases.where("not unseen").agg(F.count_distinct("label")).first()[0] < 2:
        return lambda c: F.lit(None).cast("double")
    model = GBTClassifier(labelCol="label", featuresCol="vector", weightCol="n", maxIter=TREES, maxDepth=DEPTH, seed=1).fit(
        cases.where("not unseen").select("label", F.col("n").cast("double").alias("n"), array_to_vector("features").alias("vector")))
    trees = [(w, t._java_obj.rootNode()) for w, t in zip(model.treeWeights, model.trees)]

    def score(c: Column) -> Column:
        margin = reduce(add, (w * _tree(root, c["features"]) for w, root in trees))
        return 1 / (1 + F.exp(-2 * margin))

    tested = cases.where("unseen").select("kind", "label", "n", F.floor(score(F.struct("features")) * 100).cast("int").alias("score"))
    counts = tested.groupBy("kind", "score").agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("all")).collect()
    thresholds = {}
    for kind in {r["kind"] for r in counts}:
        right = total = 0
        for r in sorted((r for r in counts if r["kind"] == kind), key=lambda r: -r["score"]):
            right, total = right + r["right"], total + r["all"]
            if r["score"] >= 50 and right >= PRECISION * total:
                thresholds[kind] = r["score"] / 100
    return lambda c: F.coalesce(F.lit(None).cast("double"), *(F.when((c["kind"] == k) & (score(c) >= t), score(c)) for k, t in sorted(thresholds.items())))


def _best(scored: Column) -> Column:
    """Of candidates that overlap, the best one; the others are dropped.

    A card number, whose check digit is right, goes before a phone number,
    then the score counts, then the length.
    """
    span = "struct<kind:int,start:int,end:int>"

    def worth(c: Column) -> Column:
        return F.struct(-F.abs(c["kind"] - KINDS.index("card")), c["score"], c["end"] - c["start"])

    def bare(c: Column) -> Column:
        return F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end"))

    def step(acc: Column, c: Column) -> Column:
        apart = acc["last"].isNull() | (c["start"] >= acc["last"]["end"])
        return F.struct(
            F.when(apart & acc["last"].isNotNull(), F.concat(acc["done"], F.array(bare(acc["last"])))).otherwise(acc["done"]).alias("done"),
            F.when(apart | (worth(c) > worth(acc["last"])), c).otherwise(acc["last"]).alias("last"))

    start = F.struct(F.array().cast(f"array<{span}>").alias("done"), F.lit(None).cast("struct<start:int,end:int,kind:int,score:double>").alias("last"))
    return F.aggregate(F.sort_array(scored), start, step, lambda acc: F.when(acc["last"].isNull(), acc["done"]).otherwise(F.concat(acc["done"], F.array(bare(acc["last"])))))


def personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``base_spans`` (strict formats) and ``spans`` (those and what the trees chose) to ``docs``.

    Each is an array of kind (a number, see KINDS), start and end in code
    points, ordered by them.  Chosen candidates overlap neither a strict span
    nor each other.  Null and empty texts have none; columns with these names
    are replaced.
    """
    ready = staged(proposed(docs, text), "pii-candidates")
    score = fitted(ready, text)
    scored = F.transform(F.filter("_candidates", lambda c: c["label"].isNull()), lambda c: F.struct(
        c["start"].alias("start"), c["end"].alias("end"), c["kind"].alias("kind"), score(c).alias("score")))
    chosen = _best(F.filter(scored, lambda c: c["score"].isNotNull()))
    return ready.withColumns({"base_spans": F.col("_strict"), "spans": F.sort_array(F.concat("_strict", chosen))}).drop("_strict", "_candidates")


def redacted(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in brackets.

    Where spans overlap, the text is taken up again after the last of them.  A
    null text stays null, and all other columns stay as they are.
    """
    kept = {c: f"_own_{c}" for c in ("spans", "base_spans") if c in docs.columns}
    names = F.array(*(F.lit(f"[{k}]") for k in KINDS))
    by_place = F.sort_array(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    pieces = F.aggregate(
        by_place, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out")),
        lambda acc, s: F.when(s["start"] < acc["at"], F.struct(F.greatest(acc["at"], s["end"]).alias("at"), acc["out"].alias("out"))).otherwise(F.struct(
            s["end"].alias("at"),
            F.concat(acc["out"], F.array(F.substr(F.col(text), acc["at"] + 1, s["start"] - acc["at"]), F.element_at(names, s["kind"] + 1))).alias("out"))),
        lambda acc: F.concat(F.array_join(acc["out"], ""), F.substr(F.col(text), acc["at"] + 1)))
    found = personal_data(docs.withColumnsRenamed(kept), text).withColumn(text, F.when(F.size("spans") > 0, pieces).otherwise(F.col(text)))
    return found.select([F.col(kept.get(c, c)).alias(c) for c in docs.columns])


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")
