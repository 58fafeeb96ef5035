"""Surrogates for personal data. All names, numbers and addresses are made up for the tests."""

import collections
import random
import re

from pyspark.sql import functions as F

from tagpulse.llm import surrogates


def replaced(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in surrogates.replace_personal_data(docs, "key").orderBy("doc_id").collect()]


def test_numbers_of_every_format_keep_their_form(spark):
    values = [
        "(555) 123-4567", "555 123 4567", "555.123.4567", "020 7946 0958", "+44 20 7946 0958", "01 23 45 67 89",
        "123-45-6789", "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "2001:db8::8a2e:370:7334",
        "2001:0db8:0000:0000:0000:8a2e:0370:7335", "fe80::1", "4000-1234-5678-9010",
    ]
    form = lambda text: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", text)))
    new = replaced(spark, [f"Use {value}, please" for value in values])
    for value, text in zip(values, new, strict=True):
        assert value not in text and form(text) == form(f"Use {value}, please")
    assert new[0][-20:-8] != "123-4567" and len(set(new)) == len(new)


def test_plain_numbers_and_versions_stay(spark):
    texts = ["version 1.2.3.4 came out", "at 12:30:45, 1 000 000 rows", "std::vector and 3.14159", "2024-01-09 to 2024-02-10", "The Old Mill", None, ""]
    assert replaced(spark, texts) == texts


def test_one_number_has_one_surrogate_in_all_formats(spark):
    new = replaced(spark, ["+1 (555) 123-4567", "(555) 123-4567", "555 123 4567", "+44 20 7946 0958", "020 7946 0958"])
    digits = [re.sub(r"\D", "", text)[-9:] for text in new]
    assert len(set(digits[:3])) == 1 and digits[3] == digits[4] != digits[0]
    assert new[0].startswith("+1 (5") and new[3].startswith("+44 2")


def test_names_are_replaced_in_every_mention(spark):
    new = replaced(spark, [
        "Mrs Ada Moss left. Moss called, and Ada's friend The Baker came.", "Mrs. Moss wrote", "We met Ada Moss there",
        "Dr Quill Tarn and Tarn", "Moss grows on stones", "Herr Hans-Peter O'Neill: O'Neill",
    ])
    one = re.fullmatch(r"Mrs (\w+) (\w+) left\. (\w+) called, and (\w+)'s friend The Baker came\.", new[0]).groups()
    assert one[1] == one[2] and one[0] == one[3] and one[0] != one[1]
    assert new[1] == f"Mrs. {one[1]} wrote" and new[2] == f"We met {one[0]} {one[1]} there"
    assert re.fullmatch(r"Dr (\w+) (\w+) and \2", new[3]) and "Tarn" not in new[3] and "Quill" not in new[3]
    assert new[4] == "Moss grows on stones"
    assert re.fullmatch(r"Herr \w+-\w+ (\w'\w+): \1", new[5]) and "Neill" not in new[5]


def test_different_values_stay_different(spark):
    """Short values leave few surrogates of the same form, and one has no letter to replace."""
    mails = [f"{a}@{b}.example.org" for a in "abcdefghij" for b in ("one", "two", "three", "four", "five", "six")]
    new = replaced(spark, [*mails, "password=******", "Mr Li", "Mr Lo"])
    assert len(set(new)) == len(new) and not set(new) & set(mails) and new[60] != "password=******"


def test_replacing_keeps_all_other_text(spark):
    """Against plain text around values, in random order, with repeated documents."""
    rng = random.Random(6)
    values = ["ann@x.example.org", "(555) 123-4567", "10.20.30.40", "123-45-6789", "token=abc123xyz", "+1 555 765 4321"]
    plain = ["some words,", "No names", "12 apples", "Ünïcode", "a\nline", "(see 4)"]
    rows = []
    for i in range(60):
        pieces = [x for _ in range(rng.randrange(1, 6)) for x in (rng.choice(plain), rng.choice(values))]
        rows.append((i, pieces))
    docs = spark.createDataFrame([(i, " | ".join(x)) for i, x in rows + rows[:20]], "doc_id long, text string")
    found = surrogates.replace_personal_data(docs, "key").withColumn("parts", F.split("text", r" \| ")).collect()
    pieces, seen = dict(rows), {}
    assert len(found) == 80
    for r in found:
        own = pieces[r.doc_id]
        assert r.parts[::2] == own[::2] and r.n_replaced == len(own) // 2
        for old, new in zip(own[1::2], r.parts[1::2], strict=True):
            assert new != old and seen.setdefault(old, new) == new


def shuffled_rows(plan):
    """Rows that each shuffle of an executed plan wrote."""
    name = plan.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        return shuffled_rows(plan.executedPlan())
    if name.endswith("QueryStageExec"):
        return shuffled_rows(plan.plan())
    below = [n for i in range(plan.children().size()) for n in shuffled_rows(plan.children().apply(i))]
    return [plan.metrics().apply("shuffleRecordsWritten").value(), *below] if name == "ShuffleExchangeExec" else below


def test_texts_without_personal_data_are_not_shuffled(spark):
    """Repeated ids, nulls and empty texts stay as they are, also where tables are too large for a broadcast."""
    rows = [(i % 50, "nothing to replace") for i in range(200)] + [(None, None), (None, ""), (7, None)]
    mails = [(3, "ask ann@x.example.org"), (3, "ask ann@x.example.org"), (None, "ask bob@x.example.org")]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = surrogates.replace_personal_data(spark.createDataFrame(rows + mails, "doc_id long, text string"), "key")
        count = collections.Counter((r.doc_id, r.text) for r in found.collect() if r.n_replaced == 0)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert count == collections.Counter(rows)
    assert sorted(str(r.doc_id) for r in found.where("n_replaced = 1").collect()) == ["3", "3", "None"]
    shuffles = shuffled_rows(found._jdf.queryExecution().executedPlan())
    assert shuffles and max(shuffles) <= len(mails)
