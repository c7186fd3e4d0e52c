"""Finds and redacts personal data in texts.

E-mail addresses, IP addresses, card and phone numbers are told by their
format alone. Beyond these, generators with a high recall propose numbers,
bank accounts and disguised addresses; boosted trees score each proposal by
its format and the words around it, and calibrated thresholds select those to
redact. The fitted trees are written out as column expressions, so texts are
searched in one pass with built-in functions only and nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.pii_examples import snippets
from podium.llm.spans import Finder, listed, with_matches
from podium.llm.storage import table

# A match begins where the last one ended or where its run of characters does,
# so that a long run without a match is read once, not once from each character.
FORMATS = [
    Finder("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", contains="@"),
    Finder("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    Finder("card", r"[0-9](?:[\x20-]?[0-9]){12,}+"),
    Finder("phone", r"\+[0-9][\x20().0-9-]+[0-9]", contains="+"),
]
PROPOSALS = [
    Finder("number", r"(?<![A-Za-z0-9])\(?[0-9][0-9\x20()./-]{4,30}[0-9](?![A-Za-z0-9])"),
    # One card number beside other numbers, which the format above takes together and drops.
    Finder("payment", r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])"),
    Finder("account", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{2,4}){3,8}(?![A-Za-z0-9])"),
    Finder("address", r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64}\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]++)++"),
]
KINDS = [f.kind for f in (*FORMATS, *PROPOSALS)]
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
AROUND = 30
MIN_PRECISION = 0.99

# Words before a proposal that speak for or against personal data, in English, German, French and Spanish.
WORDS = {
    "phone": "(?:tele)?phone|tel|telefon|rufnummer|handy|téléphone|portable|teléfono|móvil|call|ring|dial|reach|text|sms|mobile|cell|landline|fax|whatsapp|appele[rz]|ruf|rufen|anrufen|llam[ae]|llámame",
    "identity": "ssn|social|passport|reisepass|passeport|pasaporte|national id|id card|identity|insurance|tax|steuer(?:nummer)?|licen[cs]e|ausweis|führerschein|permis|dni|patient",
    "birth": "born|birth|birthday|dob|geboren|geburtsdatum|geburtstag|née?|naissance|nacid[oa]|nacimiento|cumpleaños",
    "bank": "iban|account|acct|konto|kontonummer|compte|cuenta|pay to|transfer|wire|bank|routing|sort code",
    "goods": "order|invoice|item|isbn|issn|part|ticket|version|serial|model|code|row|pages?|section|chapters?|batch|lot|sku|reference|ref|tracking"
             "|catalogue|catalog|call number|bestellung|rechnung|artikel|commande|facture|pedido|factura",
    "owner": "my|me|his|him|her|their|our|us|your|mein|meine|ihre?|mon|ma|moi|mi|su",
}
# Forms that numbers of one kind are written in.
FORMS = {
    "identity": r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$",
    "date": r"^(?:[0-3]?[0-9]([./-])[0-3]?[0-9]\1(?:19|20)?[0-9]{2}|(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9])$",
    "phone": r"^(?:\(?[0-9]{3}\)?[\x20.-]?[0-9]{3}[\x20.-][0-9]{4}|0[0-9]{1,4}[\x20/-]?[0-9]{3,8}(?:\x20[0-9]{3,4})?|0[0-9](?:\x20[0-9]{2}){4}|[0-9]{3}\x20[0-9]{3}\x20[0-9]{3})$",
}


def _digits(value: Column) -> Column:
    return F.translate(value, " ().+-", "")


def _account_checks(value: Column) -> Column:
    """Whether an international account number has the right check digits (ISO 7064, modulo 97)."""
    number = F.translate(value, " ", "")
    moved = F.concat(F.substr(number, F.lit(5)), F.left(number, F.lit(4)))

    def add(rest: Column, c: Column) -> Column:
        letter = F.ascii(c) - 55
        return F.when(letter < 10, rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + letter) % 97

    return F.char_length(number).between(15, 34) & (F.aggregate(F.split(moved, "(?!^)(?!$)"), F.lit(0), add) == 1)


def _valid(kind: str, value: Column) -> Column:
    """The checks of a format beyond its pattern."""
    if kind == "ip":
        return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.char_length(_digits(value)).between(13, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.char_length(_digits(value)).between(9, 15)
    return F.lit(True)


def _features(kind: str, s: Column) -> list[Column]:
    """What the trees see of a proposal, as doubles named f0, f1 and so on."""
    value, count = s["value"], lambda chars: F.char_length(s["value"]) - F.char_length(F.translate(s["value"], chars, ""))
    found = [
        F.lit([f.kind for f in PROPOSALS].index(kind)), F.char_length(value), count("0123456789"), count(" "), count("-"), count("."), count("/"),
        count("("), F.char_length(F.substring_index(value, "-", 1)), F.contains(value, F.lit("19")), F.contains(value, F.lit("20")),
        *[s["before"].rlike(rf"(?iu)(?<!\pL)(?:{words})(?!\pL)") for words in WORDS.values()],
        s["before"].rlike(r"[#$€£]\s*$"), F.call_function("luhn_check", _digits(value)), F.contains(value, F.lit("at")) & F.contains(value, F.lit("dot")),
        *[value.rlike(form) for form in FORMS.values()], _account_checks(value) if kind == "account" else F.lit(False),
    ]
    return [f.cast("double").alias(f"f{i}") for i, f in enumerate(found)]


def _proposals(kind: str) -> Column:
    return F.transform(kind, lambda s: F.struct(s["start"], F.lit(kind).alias("kind"), s["end"], *_features(kind, s)))


@dataclass(frozen=True)
class Scorer:
    """Boosted trees as nested conditions, and the least score for each kind of proposal."""

    trees: list[tuple[float, tuple]]
    thresholds: dict[str, float]

    def score(self, s: Column) -> Column:
        """The probability that a proposal with fields f0, f1... is personal."""

        def follow(node: tuple) -> Column:
            if len(node) == 1:
                return F.lit(node[0])
            feature, limit, low, high = node
            return F.when(s[f"f{feature}"] <= limit, follow(low)).otherwise(follow(high))

        margin = sum((follow(tree) * weight for weight, tree in self.trees), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin))

    def selects(self, s: Column) -> Column:
        limit = F.lit(2.0)
        for kind, least in self.thresholds.items():
            limit = F.when(s["kind"] == kind, F.lit(least)).otherwise(limit)
        return self.score(s) >= limit


def _tree(node) -> tuple:
    if node.subtreeDepth() == 0:
        return (node.prediction(),)
    split = node.split()
    return (split.featureIndex(), split.threshold(), _tree(node.leftChild()), _tree(node.rightChild()))


_fitted: dict[str, Scorer] = {}


def fit_scorer(spark: SparkSession) -> Scorer:
    """The scorer learned from the invented snippets, fitted once for each Spark application.

    Snippets whose wording the trees haven't seen calibrate: a kind's threshold is the
    least score from which on at least MIN_PRECISION of its proposals are personal.
    """
    app = spark.sparkContext.applicationId
    if app not in _fitted:
        rows = [(kept, text, float(label)) for text, label, kept in sorted(set(snippets()))]
        found = with_matches(spark.createDataFrame(rows, "kept boolean, text string, label double").coalesce(1), "text", PROPOSALS, AROUND)
        each = found.select("kept", "label", F.explode(F.concat(*[_proposals(f.kind) for f in PROPOSALS])).alias("s")).select("kept", "label", "s.*")
        names = [c for c in each.columns if c.startswith("f")]
        examples = VectorAssembler(inputCols=names, outputCol="features").transform(each).select("kept", "label", "kind", "features").cache()
        model = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.5, seed=3).fit(examples.where("not kept"))
        scored = model.transform(examples.where("kept")).select("kind", "label", vector_to_array("probability")[1].alias("p")).collect()
        examples.unpersist()
        thresholds = {}
        for kind in [f.kind for f in PROPOSALS]:
            own = [(r["p"], r["label"]) for r in scored if r["kind"] == kind]
            good = [p for p, _ in own if sum(y for q, y in own if q >= p) >= MIN_PRECISION * sum(q >= p for q, _ in own)]
            thresholds[kind] = max(min(good, default=2.0), 0.5)
        trees = [(w, _tree(t._java_obj.rootNode())) for w, t in zip(model.treeWeights, model.trees)]
        _fitted[app] = Scorer(trees, thresholds)
    return _fitted[app]


def with_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with two array columns of spans (``rank``, ``start``, ``end``, ``kind``), places in code points.

    ``_base`` holds e-mail and IP addresses, card and phone numbers by kind and
    start; ``_added`` the selected proposals that don't overlap one of them, but for
    account numbers around one. A null text has none.
    """
    scorer = fit_scorer(docs.sparkSession)
    found = with_matches(with_matches(docs, text, FORMATS), text, PROPOSALS, AROUND)

    def span(kind: str, s: Column) -> Column:
        return F.struct(F.lit(KINDS.index(kind)).alias("rank"), s["start"], s["end"], F.lit(kind).alias("kind"))

    def valid(kind: str) -> Column:
        return F.transform(F.filter(kind, lambda s: _valid(kind, s["value"])), lambda s: span(kind, s))

    def selected(kind: str) -> Column:
        # The digits of an account number may look like a card.
        within = lambda b, s: (F.lit(kind) == "account") & (s["start"] < b["start"]) & (b["end"] <= s["end"])
        apart = lambda s: ~F.exists("_base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]) & ~within(b, s))
        return F.transform(F.filter(f"_{kind}", lambda s: apart(s) & scorer.selects(s)), lambda s: span(kind, s))

    found = found.withColumns({"_base": F.concat(*[valid(f.kind) for f in FORMATS]), **{f"_{f.kind}": _proposals(f.kind) for f in PROPOSALS}})
    found = found.withColumn("_added", F.concat(*[selected(f.kind) for f in PROPOSALS]))
    return found.select(*docs.columns, "_base", "_added")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """A row for each document with its counts and spans of personal data.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the formats;
    ``base_spans`` lists them as ``kind:start:end`` in code points, by kind and
    start, and ``spans`` adds the selected proposals (kinds ``number``,
    ``payment``, ``account`` and ``address``). A null text has none. Rows that repeat or
    have null ids are searched each on their own; other columns are ignored; an
    empty table gives no rows.
    """
    found = with_personal_data(docs.select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("_base", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id", *[count(f.kind).alias(f"n_{f.kind}") for f in FORMATS],
        listed(F.col("_base")).alias("base_spans"), listed(F.concat("_base", "_added")).alias("spans"),
    )


def redact(docs: DataFrame) -> DataFrame:
    """The documents with personal data in ``text`` replaced by its kind, such as ``[EMAIL]``.

    Spans that overlap are replaced together, under the kind that starts
    first. All columns are returned; a null text stays null, and texts without
    personal data stay as they are.
    """
    pos = lambda s: F.struct(s["start"], s["end"], s["kind"])
    # In one struct, the documents' columns can't clash with those made here.
    rows = docs.select(F.struct("*").alias("_row"), "text")
    found = with_personal_data(rows).withColumn("_spans", F.array_sort(F.transform(F.concat("_base", "_added"), pos)))

    def merge(done: Column, s: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"), last["kind"].alias("kind"))
        return F.when(last["end"] > s["start"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(s)))

    none = F.array().cast("array<struct<start:bigint,end:bigint,kind:string>>")
    found = found.withColumn("_spans", F.aggregate("_spans", none, merge))

    def piece(s: Column, i: Column) -> Column:
        begin = F.coalesce(F.get("_spans", i - 1)["end"], F.lit(0))
        return F.concat(F.substring("text", begin.cast("int") + 1, (s["start"] - begin).cast("int")), F.lit("["), F.upper(s["kind"]), F.lit("]"))

    rest = F.substring("text", F.element_at("_spans", -1)["end"].cast("int") + 1, F.char_length("text"))
    clean = F.when(F.size("_spans") > 0, F.concat(F.array_join(F.transform("_spans", piece), ""), rest)).otherwise(F.col("text"))
    return found.select(F.col("_row").withField("text", clean).alias("_row")).select("_row.*")


def run_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """The personal data in every document, with a checksum of the spans told by format."""
    counts = [f"n_{f.kind}" for f in FORMATS]
    found = find_personal_data(table(spark, root, "documents"))
    return found.select("doc_id", *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans")
