"""Secrets in texts: strings that look random, judged by a random forest.

Any long string that mixes letters and digits is a finding, and so is any value that a
word like "password" and = or : announce. A forest trained on
labelled findings removes the false positives among them, such as checksums, paths,
identifiers and placeholders. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHARACTERS = r"[A-Za-z0-9+/_\-]"
CANDIDATE = rf"(?<!{CHARACTERS})(?=[A-Za-z+/_\-]*+[0-9])(?=[0-9+/_\-]*+[A-Za-z]){CHARACTERS}{{12,}}+={{0,2}}"
SECRET_CUES = r"(?i)passw|passphrase|pwd|secret|token|api.?key|auth|credential|private"
# A cue, = or : and, up to the end of the last word, the value without quotes and closing punctuation.
ANNOUNCED = rf"(?i)(?:{SECRET_CUES[4:]})[\w.\-]*[\"']?\s?[=:]+"
ANNOUNCED_VALUE = rf"{ANNOUNCED}\s?[\"']?([^\s\"']*[^\s\"',;.)}}\]])\S*$"
HARMLESS_CUES = r"(?i)commit|sha-?\d|md5|hash|checksum|digest|uuid|version|example|revision|build"
HARMLESS_PATHS = r"(?i)(?:^|[/_.\-])(?:tests?|examples?|samples?|fixtures?|vendor|lock)(?:$|[/_.\-])"
FEATURES = ["size", "digits", "capitals", "changes", "variety", "coverage", "secret_cue", "harmless_cue", "harmless_path"]
TRAINING_FINDINGS = 8_000
DICTIONARY_WORDS = 2_000
MADE_UP_WORDS = 1_000
MIN_SCORE = 0.5
MASK = "[secret]"
# No letter or digit goes on before or after a value that starts or ends with one.
WORD_STARTS = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"
WORD_ENDS = "(?:(?![A-Za-z0-9])|(?<![A-Za-z0-9]))"


def find_candidates(docs: DataFrame, *kept: str, path_column: str | None = None) -> DataFrame:
    """One row per finding in ``text``: the ``kept`` columns, ``place`` (its word's number), ``value`` and its surroundings.

    ``before`` holds the two words before it and its own word, which may name the value. Only texts
    with a finding are split into words.
    """
    path = F.coalesce(F.col(path_column).cast("string"), F.lit("")) if path_column else F.lit("")
    rows = docs.where(F.col("text").rlike(CANDIDATE) | F.col("text").rlike(ANNOUNCED)).select(*kept, path.alias("path"), F.split("text", r"\s+").alias("words"))
    around = lambda at, *steps: F.concat_ws(" ", *(F.get("words", at + step) for step in steps))

    def values(word: Column, at: Column) -> Column:
        near = around(at, -2, -1, 0)
        announced = F.when(near.contains("=") | near.contains(":"), F.regexp_extract(near, ANNOUNCED_VALUE, 1))
        announced = F.coalesce(announced, F.lit(""))
        others = F.filter(F.regexp_extract_all(word, F.lit(CANDIDATE), F.lit(0)), lambda value: ~announced.contains(value))
        return F.when(announced == "", others).otherwise(F.concat(F.array(announced), others))

    found = F.transform(
        "words",
        lambda word, at: F.struct(
            at.alias("place"),
            values(word, at).alias("values"),
            around(at, -2, -1, 0).alias("before"),
            around(at, 1, 2).alias("after"),
        ),
    )
    rows = rows.select(*kept, "path", F.explode(F.filter(found, lambda x: F.size(x["values"]) > 0)).alias("at"))
    return rows.select(*kept, "path", "at.place", F.explode("at.values").alias("value"), "at.before", "at.after")


def _share(value: Column, pattern: str) -> Column:
    return F.regexp_count(value, F.lit(pattern)) / F.length(value)


def with_features(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """``findings`` with the forest's ``FEATURES``.

    ``changes`` is the share of characters after which the kind of character changes, and
    ``coverage`` the share that belongs to words of ``dictionary``.
    """
    value = F.col("value")
    surroundings = F.concat_ws(" ", F.replace("before", value, F.lit(" ")), "after")
    letters = F.regexp_extract_all(F.lower(value), F.lit("[a-z]{3,}"), F.lit(0))
    known = F.array_intersect(letters, F.split(F.lit(" ".join(dictionary)), " "))
    covered = F.aggregate(known, F.lit(0), lambda total, word: total + F.length(word))
    change = r"(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[a-z0-9])|(?<=[0-9])(?=[A-Za-z])"
    features = {
        "size": F.length(value),
        "digits": _share(value, "[0-9]"),
        "capitals": _share(value, "[A-Z]"),
        "changes": _share(value, change),
        "variety": F.size(F.array_distinct(F.split(value, ""))) / F.least(F.length(value), F.lit(16)),
        "coverage": covered / F.length(value),
        "secret_cue": surroundings.rlike(SECRET_CUES),
        "harmless_cue": surroundings.rlike(HARMLESS_CUES),
        "harmless_path": F.col("path").rlike(HARMLESS_PATHS),
    }
    return findings.select("*", *(feature.cast("double").alias(name) for name, feature in features.items()))


def common_words(docs: DataFrame) -> list[str]:
    """The ``DICTIONARY_WORDS`` most frequent longer words of all documents."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit("[a-z]{3,}"), F.lit(0))).alias("word"))
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS)
    return [row["word"] for row in top.collect()]


def labelled_findings(spark, dictionary: list[str], rows: int = TRAINING_FINDINGS) -> DataFrame:
    """``text`` and ``label`` of made-up findings: secrets (1.0) in their usual forms and what is mistaken for them (0.0).

    Random strings come from hashes and ordinary ones from the first words of ``dictionary``. Use
    findings that people have labelled, in the same columns, where there are any.
    """
    words = F.split(F.lit(" ".join(dictionary[:MADE_UP_WORDS] or ["word"])), " ")
    word = lambda salt: F.get(words, F.pmod(F.xxhash64("id", F.lit(salt)), F.size(words)).cast("int"))
    digits = F.pmod(F.xxhash64("id"), F.lit(9000)) + 1000
    digest = F.sha2(F.col("id").cast("string"), 256)
    mixed = F.regexp_replace(F.base64(F.unhex(digest)), "[+/=]", "7")
    hexadecimal = F.substring(digest, 1, 40)
    forms = [
        (1.0, F.concat(F.lit("password="), F.substring(digest, 1, 18))),
        (1.0, F.concat(F.lit('token = "'), hexadecimal, F.lit('"'))),
        (1.0, F.concat(F.lit("AKIA"), F.substring(F.upper(mixed), 1, 16))),
        (1.0, F.concat(F.lit("api_key: "), mixed)),
        (1.0, F.concat(F.lit("secret "), F.substring(mixed, 1, 24))),
        (1.0, F.concat(F.lit("password="), F.substring(mixed, 1, 9))),
        (1.0, F.concat(F.lit("pwd: "), word("a"), digits)),
        (1.0, F.concat(F.lit("password: "), F.substring(mixed, 1, 6), F.lit("&"), F.substring(mixed, 7, 4))),
        (1.0, F.concat(F.lit("passphrase="), F.concat_ws("-", word("a"), word("b"), word("c"), word("h")))),
        (0.0, F.concat(F.lit("password: "), word("a"))),
        (0.0, F.concat(F.lit("author: "), word("a"))),
        (0.0, F.concat(F.lit("commit "), hexadecimal)),
        (0.0, F.concat(F.lit("sha256 checksum "), digest)),
        (0.0, F.concat_ws("_", word("a"), word("b"), word("c"), digits)),
        (0.0, F.concat(F.lit("/"), F.concat_ws("/", word("a"), word("b"), word("c")), digits)),
        (0.0, F.concat(F.lit("page="), word("a"), F.lit("-"), word("b"), F.lit("-"), word("c"), F.lit("-123"))),
        (0.0, F.concat(F.lit("token = xxxxxxxxxxxx"), digits)),
    ]
    kind = F.pmod("id", F.lit(len(forms)))
    pick = lambda of: reduce(lambda rest, i: F.when(kind == i, of(forms[i])).otherwise(rest), range(len(forms)), F.lit(None))
    text = F.concat_ws(" ", word("d"), word("e"), pick(lambda form: form[1]), word("f"), word("g"))
    return spark.range(rows).select(text.alias("text"), pick(lambda form: F.lit(form[0])).cast("double").alias("label"))


def in_paths(labelled: DataFrame) -> DataFrame:
    """``labelled`` with a made-up ``path``.

    A quarter lies in folders of tests and examples. Short passwords there are taken for
    placeholders; long random keys are secrets in any folder.
    """
    examples = F.pmod(F.xxhash64("text", F.lit("path")), F.lit(4)) == 0
    path = F.when(examples, F.lit("tests/fixtures/settings")).otherwise(F.lit("src/settings"))
    placeholder = examples & ~F.col("text").rlike("[A-Za-z0-9]{16}")
    return labelled.select("text", F.when(placeholder, 0.0).otherwise(F.col("label")).alias("label"), path.alias("path"))


def train(labelled: DataFrame, dictionary: list[str], path_column: str | None = None) -> RandomForestClassificationModel:
    """A random forest for the findings in ``labelled`` (``text``, ``label`` 0.0 or 1.0)."""
    findings = with_features(find_candidates(labelled, "label", path_column=path_column), dictionary)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(findings).select("features", "label")
    forest = RandomForestClassifier(numTrees=30, maxDepth=7, subsamplingRate=0.7, featureSubsetStrategy="sqrt", seed=7)
    return forest.fit(rows)


def score_findings(findings: DataFrame, model: RandomForestClassificationModel, dictionary: list[str]) -> DataFrame:
    """``findings`` with ``score``, the forest's probability that each is a secret."""
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(findings, dictionary))
    scored = model.transform(rows).withColumn("score", vector_to_array("probability")[1])
    return scored.select(*findings.columns, "score")


def scan(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    path_column: str | None = None,
    labelled: DataFrame | None = None,
) -> DataFrame:
    """Every finding in every document: ``(id_column, place, value, score, is_secret)``.

    The forest is trained on ``labelled`` (``text``, ``label`` 0.0 or 1.0 and, if known, ``path``), or else on made-up
    findings. A NULL or empty text has no findings. Repeated rows give repeated findings.
    """
    path = F.col(path_column) if path_column else F.lit("")
    docs = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("text"), path.alias("_path"))
    dictionary = common_words(docs)
    if labelled is None:
        labelled = in_paths(labelled_findings(docs.sparkSession, dictionary))
    model = train(labelled, dictionary, "path" if "path" in labelled.columns else None)
    scored = score_findings(find_candidates(docs, "_id", path_column="_path"), model, dictionary)
    secret = F.col("score") >= MIN_SCORE
    return scored.select(F.col("_id").alias(id_column), "place", "value", "score", secret.alias("is_secret"))


def mask_secrets(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    path_column: str | None = None,
    labelled: DataFrame | None = None,
) -> DataFrame:
    """All documents in their own columns, with every secret in their text replaced by ``MASK``.

    A secret is replaced wherever its document repeats it as a word of its own, not inside other words.
    """
    found = scan(docs, id_column, text_column, path_column, labelled).where("is_secret")
    values = F.array_sort(F.collect_set(F.struct((-F.length("value")).alias("order"), "value")))
    found = found.groupBy(F.col(id_column).alias("_id")).agg(values.alias("_secrets"))
    text = docs[text_column]
    quoted = lambda value: F.concat(F.lit(r"\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    pattern = lambda value: F.concat(F.lit(WORD_STARTS), quoted(value), F.lit(WORD_ENDS))
    masked = F.aggregate(found["_secrets"], text, lambda text, one: F.regexp_replace(text, pattern(one["value"]), F.lit(MASK)))
    columns = [F.coalesce(masked, text).alias(c) if c == text_column else docs[c] for c in docs.columns]
    return docs.join(found, docs[id_column].eqNullSafe(found["_id"]), "left").select(*columns)
