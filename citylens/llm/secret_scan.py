"""Find credentials in texts, with a random forest that removes false findings.

Long strings with digits or mixed case are cheap to find but are mostly numbers, hashes and addresses.
Each candidate is described by its length, how its characters follow one another, how much
of it common words cover, whether it lies in a path, and the words beside it.  A forest
trained on labelled findings then tells credentials from the rest.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.llm.language_model import count_words
from citylens.workspace import shared_root

#: Labelled findings that the forest is trained on, about; a random subset if there are more.
TRAINING_FINDINGS = 20_000
DICTIONARY_WORDS = 20_000
# At least 16 characters that end before a closing full stop, and the padding of encoded bytes.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9_+/.~-])[A-Za-z0-9_+/.~-]{15,}[A-Za-z0-9_+/-](?:={1,2}(?![A-Za-z0-9_+/=.~-]))?")
NAMING = ["token", "secret", "password", "passwd", "pwd", "key", "apikey", "auth", "bearer", "credential"]
HAS_DIGIT_OR_INNER_CAPITAL = re.compile(r"[0-9]|[a-z][A-Z]")
# Formats that providers document for their keys.
KNOWN_FORMATS = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,})$"
ASSIGNED = r"(?i)(token|secret|password|passwd|api_?key|access_?key)[\"']?\s*[:=]\s*[\"']?$"
# Numbers and dates, UUIDs, host and file names, paths, and several words written as one.
HARMLESS = (
    r"^([0-9.-]+|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
    r"|[a-z0-9-]++(?:\.[a-z0-9-]++)++(?<=[a-z])|~?(?:[A-Z]?[a-z0-9_.-]*+/)++[A-Z]?[a-z0-9_.-]*|[a-z]*+(?:[A-Z][a-z]{2,}+)++)$"
)
CHECKSUM = r"^([0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}|[0-9a-f]{128})$"


def _kind(character: str) -> int:
    return 0 if character.isdigit() else 1 if character.islower() else 2 if character.isupper() else 3


def describe(value: str, before: str, after: str, dictionary: set[str]) -> list[float]:
    """The features of one candidate and the text on both sides of it."""
    kinds = [_kind(c) for c in value]
    steps = Counter(zip(kinds, kinds[1:]))
    counts = Counter(value)
    words = [w for w in re.findall(r"[a-z]{3,}", value.lower()) if w in dictionary]
    near = re.findall(r"\w+", before.lower())[-2:]
    return [
        float(len(value)),
        -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values()),
        *(steps[a, b] / len(value) for a in range(4) for b in range(4)),
        sum(map(len, words)) / len(value),
        float("/" in value or before.endswith(("/", ":"))),
        float(before.rstrip().endswith(("=", ":", '"', "'"))),
        float(any(n in w for w in near for n in NAMING)),
        float(any(n in after.lower() for n in NAMING)),
        float(bool(near) and near[-1] in dictionary),
    ]


def find_candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, start, value, before, features`` of every long string with a digit or an inner capital.

    ``docs`` has ``doc_id`` and ``text``; whole texts are searched.  ``start`` counts
    characters from 0 and ``before`` is the text just before the value.  Null and empty
    texts have none; repeated rows give repeated findings.  Words tied at the end of the
    dictionary of frequent words enter it in alphabetical order.
    """
    common = count_words(docs).where("length(word) > 2").orderBy(F.desc("n"), "word").limit(DICTIONARY_WORDS)
    dictionary = set(common.toArrow()["word"].to_pylist())

    def find(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            rows = []
            for i, text in enumerate(batch.column(1).to_pylist()):
                for m in CANDIDATE.finditer(text or ""):
                    if not HAS_DIGIT_OR_INNER_CAPITAL.search(m[0]):
                        continue
                    before, after = text[max(0, m.start() - 30) : m.start()], text[m.end() : m.end() + 30]
                    rows.append((i, m.start(), m[0], before, describe(m[0], before, after, dictionary)))
            if rows:
                at, *columns = zip(*rows)
                types = [pa.int64(), pa.string(), pa.string(), pa.list_(pa.float64())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at)), *map(pa.array, columns, types)],
                    ["doc_id", "start", "value", "before", "features"],
                )

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(find, f"doc_id {kind}, start long, value string, before string, features array<double>")


def judge_findings(findings: DataFrame, labelled: DataFrame, training_findings: int = TRAINING_FINDINGS) -> DataFrame:
    """``findings`` with ``likelihood``, from 0 to 1, that each is a credential.

    ``labelled`` has ``features`` and ``secret`` (0 or 1, or null where unknown).  Unless it
    has labels of both kinds, nothing can be learned and every finding gets 0.
    """
    known = labelled.where("secret is not null").select("features", F.col("secret").cast("double").alias("secret"))
    n, low, high = known.agg(F.count("*"), F.min("secret"), F.max("secret")).first()
    if low == high:
        return findings.withColumn("likelihood", F.lit(0.0))
    share = int(min(1.0, training_findings / n) * 1_000_000)
    sample = known.where(F.pmod(F.xxhash64("features"), F.lit(1_000_000)) < share)
    forest = RandomForestClassifier(
        featuresCol="vector", labelCol="secret", probabilityCol="odds", numTrees=30, maxDepth=8, seed=1
    ).fit(sample.withColumn("vector", array_to_vector("features")))
    judged = forest.transform(findings.withColumn("vector", array_to_vector("features")))
    return judged.select(*findings.columns, vector_to_array("odds")[1].alias("likelihood"))


def known_labels(value: Column, before: Column) -> tuple[Column, Column]:
    """Whether a finding is surely a credential, and whether it is surely harmless.

    Credentials are in a provider's documented format or assigned to a name such as ``token``.
    Numbers, UUIDs, host names and paths are harmless, and so are checksums that no word for a
    credential precedes.
    """
    secret = value.rlike(KNOWN_FORMATS) | before.rlike(ASSIGNED)
    checksum = value.rlike(CHECKSUM) & ~before.rlike("(?i)" + "|".join(NAMING))
    return secret, ~secret & (value.rlike(HARMLESS) | checksum)


def scan_documents(docs: DataFrame) -> DataFrame:
    """All candidates in ``docs`` (see :func:`find_candidates`) with their ``likelihood``.

    The forest learns from findings that :func:`known_labels` settles.  Sure credentials get 1.
    """
    shared_root(docs.sparkSession)
    found = find_candidates(docs).checkpoint()
    secret, harmless = known_labels(F.col("value"), F.col("before"))
    judged = judge_findings(found, found.withColumn("secret", F.when(secret, 1).when(harmless, 0)))
    return judged.withColumn("likelihood", F.when(secret, 1.0).otherwise(F.col("likelihood")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate of every document, and whether it is taken for a credential."""
    judged = scan_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return judged.select("doc_id", "start", F.length("value").alias("length"), "likelihood", (F.col("likelihood") >= 0.5).alias("secret"))
