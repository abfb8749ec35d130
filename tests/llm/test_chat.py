"""All chat turns in these tests are synthetic."""

import hashlib
import json
import random
from collections import Counter

from pyspark.sql.functions import lit

from tests.llm.corpus import collect_row_counts
from touchline.llm.chat import FieldSource, classify_records, format_conversations
from touchline.llm.queries import conversation_digests, read_table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
DIGEST_COLUMNS = "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"


def expected_digests(rows) -> Counter:
    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append(
            (turn is None, turn, role or "", text or "")
        )
    result = Counter()
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        result[conv_id, len(turns), digests[0], len(loss_text), digests[1]] += 1
    return result


def test_all_layouts_format_to_same_conversation(spark, tmp_path):
    messages = [
        {"role": "user", "content": "Hi\n\nall"},
        {"role": "assistant", "content": "Yes"},
    ]
    dialogue = [
        {"from": "human", "value": "Hi\n\nall"},
        {"from": "gpt", "value": "Yes"},
    ]
    records = [
        {"messages": messages, "origin": {"site": "x"}},
        {"conversations": dialogue},
        {"instruction": "Hi", "input": "all", "output": "Yes"},
        {"instruction": "Hi\n\nall", "input": "", "output": "Yes"},
        {"prompt": "Hi\n\nall", "completion": "Yes"},
        {"question": {"text": "Hi\n\nall"}, "answer": {"text": "Yes", "votes": 3}},
        {"messages": messages, "prompt": "a stray copy"},
        {"unheard_of": "layout"},
    ]
    lines = (
        json.dumps({"conv_id": n, "turn": 0, **record})
        for n, record in enumerate(records)
    )
    (tmp_path / "mixed.json").write_text("\n".join(lines))
    df = spark.read.json(str(tmp_path))

    classified = classify_records(df).orderBy("conv_id").collect()
    layouts = [
        "messages",
        "dialogue",
        "instruction",
        "instruction",
        "prompt",
        "question",
        "messages",
    ]
    assert [row.layout for row in classified] == [*layouts, None]
    assert len({row.fingerprint for row in classified}) == 7
    expected = "<s>user<|text|>Hi\n\nall</s><s>assistant<|text|>Yes</s>"
    assert collect_row_counts(format_conversations(df), "formatted") == {
        (expected,): 7,
        ("",): 1,
    }


def test_supports_custom_layout(spark):
    records_df = spark.sql(
        "SELECT 1 AS conv_id, 0 AS turn, named_struct('said', 'Hi') AS caller"
    )
    layouts = {"call": [FieldSource("user", ("caller.said",))]}
    (conversation,) = format_conversations(records_df, layouts=layouts).collect()
    assert conversation.formatted == "<s>user<|text|>Hi</s>"


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(1)
    tokens = ["<s>", "</s>", "<|text|>", "[INST]", "[/INST]"]
    tokens += ["\\", "<", "/s>", "\n", "😀", "$1", "%s"]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(tokens, k=rng.randint(0, 6)))

    roles = ["user", "assistant"]
    rows = [
        (
            n % 40,
            n,
            rng.choice([*roles, make_adversarial_text()]),
            make_adversarial_text(),
        )
        for n in range(600)
    ]
    rows += [(50, 0, "assistant", None), (50, 1, None, "x"), (50, None, "user", "last")]
    rows += [
        (51, 0, "user", "b"),
        (51, 0, "user", "a"),
        (51, 0, "user", "a"),
        (51, -3, "user", ""),
    ]
    rows += [(None, 0, "assistant", "y" * 2_000_000)]
    rows += [(52, n, roles[n % 2], str(n)) for n in range(3000)]
    extra_cols = dict.fromkeys(
        ["turns", "layout", "part", "segments", "messages", "a.b"], lit(1)
    )
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(extra_cols)
    assert collect_row_counts(
        conversation_digests(turns_df), *DIGEST_COLUMNS
    ) == expected_digests(rows)

    parts = [row.formatted for row in format_conversations(turns_df).collect()]
    assert max(part.count("</s>") for part in parts) == 256
    assert ["".join(parts).count(token) for token in tokens[:5]] == [len(rows)] * 3 + [
        0,
        0,
    ]


def test_empty_input(spark):
    assert conversation_digests(spark.createDataFrame([], TURNS_SCHEMA)).collect() == []


def test_query_matches_reference_without_python_udfs(medium):
    turns_df = read_table(medium.spark, medium.folder, "conversations")
    result_df = conversation_digests(turns_df)
    assert collect_row_counts(result_df, *DIGEST_COLUMNS) == expected_digests(
        turns_df.collect()
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
