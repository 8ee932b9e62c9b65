"""Test that the corpus example in the README runs."""

import re

from tests.llm.corpus import sample_dir
from tests.test_readme import README


def test_corpus_example_runs(spark, tmp_path):
    namespace = {"spark": spark, "data_dir": sample_dir(), "ledger_dir": str(tmp_path)}
    exec(
        re.search("```python\n(from tallyhouse.llm.*?)```", README, re.DOTALL)[1],
        namespace,
    )
    assert (
        0
        < namespace["secrets"].count()
        < namespace["distinct"].count()
        < namespace["docs"].count()
    )
