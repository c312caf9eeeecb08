"""Test the JSON expressions against Python's parser. The malformed inputs are synthetic."""

import json
import random

from pyspark.sql.functions import col

from askveil.functions import strict_json as sj
from askveil.operators.stored import stored_fields
from askveil.operators.submissions import parse_submissions
from tests.support import models
from tests.support.awkward import BASE_TIME
from tests.support.tables import collect_dicts, make_df

CORNER_CASES = [
    *(
        "",
        " ",
        "nul",
        "nullx",
        "truefalse",
        "1 2",
        "01",
        "1.",
        ".5",
        "+1",
        "-",
        "1e",
        "NaN",
    ),
    *(
        "-Infinity",
        "{1:2}",
        "{null:1}",
        '{"a" 1}',
        '{"a":"b":1}',
        "{'a':1}",
        "[1,]",
        "[,1]",
    ),
    *(
        '{"a":1,}',
        "{} x",
        "{}}",
        "{},{}",
        "{},null",
        "{},null]}",
        '{}],"x":[1',
        "\N{BOM}{}",
    ),
    *(
        '"a\nb"',
        '"\\x"',
        '"\\u12"',
        '"abc',
        '"abc\\"',
        '["a 1]',
        "/**/1",
        '{"a":[1 2],"a":1}',
    ),
    *(
        "0",
        "-0",
        "9.50",
        "1E+3",
        "1" * 40,
        " null\t",
        '""',
        '"\\\\"',
        '"a\\":1"',
        '":"',
        '"{"',
    ),
    *(
        '{ "a" :\r\n[ ] }',
        '{"":{"":null}}',
        '["😀\\ud83d\\ude00","\\\\uD83D","\\u0001\\/"]',
    ),
]
PAYLOADS = [
    '{"form_id":"f","raw_response":{"responder":"a","q1":"x\\"y","q2":5,"q3":null,"q4":"é"}}',
    '{"form_id": "f", "response_id": "7", "submitted_at": "2026-03-01T10:00:00+01:00", '
    '"answers": [{"question_id": "q1", "question": "Q", "answer": "[\\"a\\"]"}]}',
    '{"form_id":5,"form_id":"f","raw_response":{"b":1.50,"a":[1e3,{"k":true}],"b":false,"@x":0}}',
    '{"form_id":"f","raw_response":{"b":"1","a":"2","b":"3"},"answers":[],"response_id":""}',
]


def damaged(texts: list[str], num_samples: int) -> list[str]:
    """Return random samples of the texts with a few characters deleted, inserted or replaced."""
    rng = random.Random(0)

    def mutate(text: str) -> str:
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text))
            inserted = rng.choice(["", *'"\\{}[],: 01-.e\n'])
            text = text[:pos] + inserted + text[pos + rng.randint(0, 2) :]
        return text

    return [mutate(rng.choice(texts)) for _ in range(num_samples)]


def test_parse_accepts_only_strict_json(spark):
    texts_df = make_df(
        spark, zip(CORNER_CASES + damaged(PAYLOADS, 3000)), "text string"
    )
    for row in collect_dicts(texts_df.withColumn("node", sj.parse(col("text")))):
        assert (row["node"] is None) == (
            models.parse(row["text"]) is models.INVALID_JSON
        ), row


def test_validation_errors_and_answers_match_reference_model(spark):
    wrapped = [
        f'{{"form_id":"f","raw_response":{{"q":{text}}}}}' for text in CORNER_CASES
    ]
    payloads = [None, *CORNER_CASES, *wrapped, *PAYLOADS, *damaged(PAYLOADS, 6000)]
    deliveries_df = make_df(
        spark, [(1, BASE_TIME, payload) for payload in payloads], "deliveries"
    )
    rows = collect_dicts(parse_submissions(deliveries_df))
    for row in rows:
        envelope = models.parse(row["payload"])
        assert (
            ["not_json"] if row["errors"] is None else row["errors"]
        ) == models.find_validation_errors(envelope)
        if row["verdict"] == "valid":
            answers = [tuple(answer.values()) for answer in row["answers"]]
            assert (row["form_id"], answers) == (
                envelope["form_id"],
                models.extract_answers(envelope),
            )
    assert {row["verdict"] for row in rows} == {"valid", "invalid", "not_json"}


def test_stored_fields_is_empty_unless_all_fields_are_valid(spark):
    valid_json = (
        '[{"field_name": "a", "value": "x\\n\\u00e9"}, {"field_name":"b","value":"5"}]'
    )
    edge_cases = [
        '[{"value":"1","value":"2","field_name":"a","x":0}]',
        '[{"field_name":"a","value":5}]',
    ]
    texts = [valid_json, *edge_cases, *CORNER_CASES, *damaged([valid_json], 3000)]
    df = make_df(spark, [(text,) for text in texts], "fields_json string")
    for row in collect_dicts(df.withColumn("fields", stored_fields())):
        items = models.parse(row["fields_json"])
        fields = [
            {
                k: item.get(k) if isinstance(item, dict) else None
                for k in ("field_name", "value")
            }
            for item in (items if isinstance(items, list) else [])
        ]
        all_valid = all(
            isinstance(value, str) for field in fields for value in field.values()
        )
        assert row["fields"] == (fields if all_valid else []), row


def test_long_answer_is_fully_parsed_and_truncated_payload_is_rejected(spark):
    answer = 'say "hi"\\\n' * 200_000
    valid_payloads = [
        json.dumps({"form_id": "f", "raw_response": {"q": answer}}, indent=indent)
        for indent in (None, 1)
    ]
    deliveries = [
        (1, BASE_TIME, text) for text in (*valid_payloads, valid_payloads[0][:-9])
    ]
    rows = collect_dicts(parse_submissions(make_df(spark, deliveries, "deliveries")))
    assert [row["verdict"] for row in rows] == ["valid", "valid", "not_json"]
    assert [row["answers"][0]["answer"] == answer for row in rows[:2]] == [True, True]
