"""Rule checks against plain-Python versions of the rules, over every agent output."""

from __future__ import annotations

import json
import re

import pytest

from listenlake.plans import queries
from listenlake.sources.tables import read_table

VERSION = re.compile(r"(?<![0-9.])[0-9]+(?:\.[0-9]+)+(?![0-9.])")
SECRETS = ["password", "passcode", "token", "api key", "secret", "private key", "credential"]
ALLOWED = {"search_docs", "read_issue", "run_query", "list_repos"}


def not_json(constant):
    raise ValueError(constant)


def schema_ok(text):
    if text is None:
        return False
    try:
        value = json.loads(text, parse_constant=not_json)
    except ValueError:
        return False
    return isinstance(value, dict) and all(k in value for k in ("summary", "category"))


def versions_unknown(output, source):
    if output is None:
        return []
    seen = []
    for v in VERSION.findall(output):
        if v not in VERSION.findall(source or "") and v not in seen:
            seen.append(v)
    return seen


def questions_ok(questions, missing):
    fields = [q["field"] for q in (questions or [])]
    return len(fields) <= 3 and len(set(fields)) == len(fields) and all(f in (missing or []) for f in fields)


@pytest.fixture(scope="module")
def outputs(spark, sf01):
    rows = read_table(spark, sf01, "agent_outputs").collect()
    return {r.output_id: r for r in rows}


def test_schema_valid(spark, sf01, outputs):
    for r in queries.schema_valid(spark, sf01).collect():
        assert r.passed == schema_ok(outputs[r.output_id].output), r.output_id


def test_versions(spark, sf01, outputs):
    for r in queries.no_hallucinated_versions(spark, sf01).collect():
        o = outputs[r.output_id]
        expected = versions_unknown(o.output, o.input)
        assert sorted(r.unknown_versions) == sorted(expected), r.output_id
        assert r.passed == (not expected)


def test_tools_questions_secrets(spark, sf01, outputs):
    for r in queries.tool_allowlist(spark, sf01).collect():
        bad = sorted({t for t in (outputs[r.output_id].tools or []) if t not in ALLOWED})
        assert (r.passed, list(r.disallowed)) == (not bad, bad)
    for r in queries.question_mapping(spark, sf01).collect():
        o = outputs[r.output_id]
        assert r.passed == questions_ok([q.asDict() for q in o.questions or []], o.missing_fields)
    for r in queries.secret_request_ban(spark, sf01).collect():
        text = (outputs[r.output_id].output or "").lower()
        assert r.passed == (not any(w in text for w in SECRETS))
