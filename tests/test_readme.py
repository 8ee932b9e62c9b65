"""Test that the README examples work as documented."""

import re
from pathlib import Path

from tallyhouse.deployment import DeploymentConfig

README = (Path(__file__).parent.parent / "README.md").read_text()


def example(language: str) -> str:
    return re.search(f"```{language}\n(.*?)```", README, re.DOTALL).group(1)


def test_commented_out_settings_match_defaults(tmp_path):
    original_path = tmp_path / "shown.toml"
    uncommented_path = tmp_path / "full.toml"
    original_path.write_text(example("toml"))
    uncommented_path.write_text(re.sub("(?m)^# ", "", example("toml")))
    assert DeploymentConfig.load(original_path) == DeploymentConfig.load(
        uncommented_path
    )


def test_library_example_runs(spark, data_dirs):
    namespace = {"spark": spark, "data_dir": data_dirs["awkward"]}
    exec(example("python"), namespace)
    assert not namespace["per_minute"].isEmpty() and not namespace["rejects"].isEmpty()
