"""What steps keep in a Python worker."""

import weakref

from spendlens.llm import frames


class Table:
    pass


def test_a_step_drops_what_others_left():
    table = Table()
    gone = weakref.ref(table)
    frames.held("tokenizer")["rules"] = table
    del table
    assert "rules" in frames.held("tokenizer")
    frames.held("repeats")
    assert gone() is None and frames.held("tokenizer") == {}
