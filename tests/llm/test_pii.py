"""Personal data against a plain search; all identities here are made up."""

import random
import re
import time

from pyspark.sql import functions as F

from eventlens.llm.jobs import personal_data_report
from eventlens.llm.pii import find_personal_data, mask_personal_data


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _by_hand(text):
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(d := re.sub("[ -]", "", m)) <= 19 and _luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    return [(k, m.start(), m.end()) for k, (p, ok) in rules.items() for m in re.finditer(p, text or "") if ok(m[0])]


def test_valid_finds_equal_a_plain_search(spark, data_dir):
    rng = random.Random(12)
    parts = ["a.b@c-d.org", "x@y", "@", "1.2.3.4", "01.2.3.256", "1.1.1.1.1.1.1.1", "4111 1111-1111 1111", "4111111111111112", "+1 (20) 555-0100", "+49.", "9", ".", "-", "é", "😀", " ", "_q@e.fr", "00000.0.0.0"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", "", ","]) for _ in range(30)) for _ in range(300)]
    texts += [r.text for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("text").collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in find_personal_data(docs).collect():
        assert [(s.kind, s.start, s.end) for s in r.spans if s.valid] == _by_hand(texts[r.doc_id]), texts[r.doc_id]


def test_masked_texts_hold_no_valid_finds_and_clean_ones_stay(spark):
    secret = "3f76bb46f51625a07193ae74d1cc485f188b9b5d"
    rows = [(i, f"Write to joe{i}@mail.example or +1 (202) 555-01{i:02d}. token = \"{secret}\" ok", "x") for i in range(10, 60)]
    rows += [(1, "Nothing personal in version 1.2.3, page 44.", "x"), (2, None, "x"), (None, "", "x"), (3, "word " * 200_000, "x"), (4, "7" * 50_000 + " " + "a" * 50_000, "x")]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, found string")
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns
    texts = sorted(((r.doc_id or 0, r.text, r.found) for r in masked.collect()), key=str)
    assert len(texts) == len(rows) + 1
    for doc, text, other in texts:
        was = next(t for d, t, _ in rows if (d or 0) == doc)
        assert other == "x" and text == ('Write to [EMAIL] or [PHONE]. token = "[SECRET]" ok' if doc >= 10 else was)


def test_texts_with_very_many_numbers(spark):
    """Log-like texts: the time may not grow with the square of what they hold."""
    lines = {"short": "12345 ", "ip": "10.0.0.7 ", "card": "4111111111111111, ", "email": "a@b.example "}
    seconds = {}
    for n in (20_000, 80_000):
        docs = spark.createDataFrame([(i, line * n) for i, line in enumerate(lines.values())], "doc_id long, text string").repartition(4, "doc_id")
        began = time.monotonic()
        found = {r.doc_id: (r.n, r.last) for r in find_personal_data(docs).selectExpr("doc_id", "size(spans) n", "try_element_at(spans, -1).end last").collect()}
        masked = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
        seconds[n] = time.monotonic() - began
        assert found == {0: (0, None), 1: (n, 9 * n - 1), 2: (n, 18 * n - 2), 3: (n, 12 * n - 1)}
        assert masked == {0: "12345 " * n, 1: "[IP] " * n, 2: "[CARD], " * n, 3: "[EMAIL] " * n}
    assert seconds[80_000] < 8 * seconds[20_000] and seconds[80_000] < 60


def test_a_key_may_begin_with_many_letters(spark):
    key = "a" * 60 + "7" * 60 + "Z"  # made up
    docs = spark.createDataFrame([(i, f"password: {key}") for i in range(20)], "doc_id int, text string")
    assert all([s.kind for s in r.spans] == ["secret"] for r in find_personal_data(docs).collect())


def test_empty_tables_and_plans_without_python(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_personal_data(docs).count() == mask_personal_data(docs).count() == 0
    plan = mask_personal_data(docs.withColumn("n", F.lit(1)))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_the_report_counts_valid_finds_by_kind(spark, tmp_path):
    # Made-up contact data.
    rows = [(1, "a@b.example c@d.example 10.0.0.1 300.0.0.1 +1 (555) 010-9999"), (2, "card 4111 1111 1111 1111"), (3, None), (4, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in personal_data_report(spark, str(tmp_path)).collect()}
    assert got == {1: (2, 1, 0, 1), 2: (0, 0, 1, 0), 3: (0, 0, 0, 0), 4: (0, 0, 0, 0)}
