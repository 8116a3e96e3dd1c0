"""Test that the example in the package README runs."""

import re
from importlib import resources

import pyarrow.parquet as pq


def test_readme_example_writes_balanced_shards_of_full_sequences(
    spark, samples, tmp_path
):
    readme = (resources.files("careledger.llm") / "README.md").read_text("utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    exec(
        example.replace('"/data/', f'"{tmp_path}/').replace(
            f"{tmp_path}/crawl", str(samples / "sf0.001")
        ),
        {},
    )

    output_pdf = pq.read_table(tmp_path / "shards").to_pandas()
    shard_sizes = output_pdf.shard.value_counts()
    assert len(shard_sizes) == 4 and shard_sizes.max() - shard_sizes.min() <= 1
    assert set(output_pdf.token_ids.map(len)) == {4 * 2048}
