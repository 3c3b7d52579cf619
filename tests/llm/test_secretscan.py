"""The secret scan and its ledger.  All credentials are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from silverline.llm.secretscan import RULES, Rule, find_secrets, scan_versions, written
from silverline.session import work_dir

HEX = "0123456789abcdef" * 2
CASES = {
    "password = hunter22": "assign:0:19",
    'é "API_KEY": "abc.def"': "assign:3:21",
    "pasſword=abcdef toKen=abcdef": "",  # only ASCII letters have cases
    "token: a=b": "",  # too short
    "token:token:abcdef": "",  # the short match uses up the second word
    "secret=secret=abcdef": "assign:0:20",
    "AKIA" + "A" * 15: "",
    "xAKIA" + "A" * 16 + "b": "access:1:21",
    "f" * 23: "",
    HEX.upper(): "",
    "token=" + HEX: f"assign:0:{6 + len(HEX)},hex:6:{6 + len(HEX)}",
    "日本 -----BEGIN RSA PRIVATE KEY-----": "private_key:3:34",
    "postgres://me:pw@host/db": "url_password:0:17",
    "": "",
}


@pytest.mark.parametrize("text", CASES)
def test_find_secrets(text):
    order = [rule.kind for rule in RULES]
    found = sorted((start, order.index(kind), end) for _, kind, start, end in find_secrets(text))
    assert ",".join(f"{order[kind]}:{start}:{end}" for start, kind, end in found) == CASES[text]


def history(spark, texts):
    rows = [(f"path/{i}", text, "clash", "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "path string, text string, blob string, rules string")


def scan(spark, texts, ledger, rules=RULES):
    done = scan_versions(history(spark, texts), ledger, key="path", rules=rules)
    return {row["path"]: row["x"] for row in done.select("path", written("spans").alias("x")).collect()}


def scanned(spark, ledger):
    return spark.read.parquet(ledger).count()


def test_findings_reach_every_copy(spark):
    texts = [*CASES, None, *list(CASES) * 3, "a b " * 500_000 + HEX]
    want = [CASES.get(x, "") for x in texts[:-1]] + [f"hex:2000000:{2000000 + len(HEX)}"]
    ledger = work_dir(spark, "ledger")
    assert scan(spark, texts, ledger) == {f"path/{i}": x for i, x in enumerate(want)}
    assert scanned(spark, ledger) == len(CASES) + 1  # each content once; NULL is empty


def test_only_unseen_contents_and_rules_are_scanned(spark):
    ledger = work_dir(spark, "ledger")
    first, more = ["token=" + HEX, "plain"], ["token=" + HEX, "plain", "AKIA" + "B" * 16]
    scan(spark, first, ledger)
    again = scan(spark, more, ledger)
    assert scanned(spark, ledger) == 3
    assert again["path/0"] == f"assign:0:{6 + len(HEX)},hex:6:{6 + len(HEX)}"
    changed = (*RULES[:2], Rule("hex", r"[0-9a-f]{8}"))
    assert scan(spark, more, ledger, changed)["path/0"] == (
        f"assign:0:{6 + len(HEX)},hex:6:14,hex:14:22,hex:22:30,hex:30:38")
    new = spark.read.parquet(ledger).filter(F.array_contains("rules", changed[2].version))
    assert {tuple(row["rules"]) for row in new.collect()} == {(changed[2].version,)}
    assert new.count() == 3
    assert scan(spark, more, ledger) == again


def test_repeated_rows_without_keys_and_no_rows(spark):
    rows = spark.createDataFrame([(None, "secret=" + HEX)] * 3, "doc_id long, text string")
    found = scan_versions(rows, work_dir(spark, "ledger")).collect()
    assert [len(row["spans"]) for row in found] == [2, 2, 2]
    assert scan_versions(rows.limit(0), work_dir(spark, "ledger")).count() == 0
