"""Preference pairs from made-up conversations."""

from sieve.llm.preferences import format_preferences

TURNS = "conv_id long, turn long, role string, text string"


def test_prompt_and_masked_completions(spark):
    chosen = [(1, 0, "system", "Be kind"), (1, 1, "user", "Hi"), (1, 2, "assistant", "Hello é🙂"), (1, 3, "user", "Bye"),
              (1, 4, "assistant", "See you"), (1, 4, "assistant", "See you"), (2, 0, "user", "Same"), (2, 1, "assistant", "Same"),
              (3, 0, "user", "Only chosen"), (4, 0, "user", "A"), (5, 0, None, None), (5, 1, "assistant", "x"),
              (None, 0, "user", "no pair"), (6, None, "user", "no turn")]
    rejected = [(1, 0, "system", "Be kind"), (1, 1, "user", "Hi"), (1, 2, "assistant", "Go away"),
                (2, 0, "user", "Same"), (2, 1, "assistant", "Same"), (4, 0, "user", "B"), (5, 0, None, None)]
    df = format_preferences(spark.createDataFrame(chosen, TURNS).repartition(3), spark.createDataFrame(rejected, TURNS))
    got = {r.conv_id: r for r in df.collect()}
    assert set(got) == {1, 2, 4, 5}
    one = got[1]
    assert one.common_turns == 2
    assert one.prompt == "<|system|>\nBe kind<|end|>\n<|user|>\nHi<|end|>\n"
    assert one.chosen == "<|assistant|>\nHello é🙂<|end|>\n<|user|>\nBye<|end|>\n<|assistant|>\nSee you<|end|>\n"
    assert [one.chosen[s.start:s.end] for s in one.chosen_spans] == ["Hello é🙂<|end|>\n", "See you<|end|>\n"]
    assert [one.rejected[s.start:s.end] for s in one.rejected_spans] == ["Go away<|end|>\n"]
    assert (got[2].common_turns, got[2].chosen, got[2].rejected, got[2].chosen_spans) == (2, "", "", [])
    assert got[4].prompt == "" and got[4].rejected == "<|user|>\nB<|end|>\n" and got[4].rejected_spans == []
    assert (got[5].common_turns, got[5].prompt, got[5].rejected) == (1, "<||>\n<|end|>\n", "")


def test_no_rows(spark):
    none = spark.createDataFrame([], TURNS)
    assert format_preferences(none, none).count() == 0
