from __future__ import annotations

from wardmill.llm.__main__ import main


def test_cli_passes_options_to_job_and_writes_output(spark, corpus_dir, tmp_path):
    main(
        [
            "page_archiving",
            "--source",
            corpus_dir,
            "--target",
            f"{tmp_path}/crawl",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert list(tmp_path.glob("crawl/*.warc.gz"))
    assert (
        spark.read.parquet(f"{tmp_path}/out").count()
        == spark.read.parquet(f"{corpus_dir}/pages.parquet").count()
    )
