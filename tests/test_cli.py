"""The command-line runs of the three report jobs, over files written here.
The price lines and text are made up for the test."""

import glob
import os

import pytest

from pricemill.cli import main


def read_all(folder):
    out = []
    for f in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(f, encoding="utf-8") as fh:
            out += fh.read().splitlines()
    return out


@pytest.fixture()
def landed(scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.csv", "w") as fh:
        fh.write("ticker,date,open,high,low,close,volume,ex-dividend,split_ratio,adj_open,adj_high,adj_low,adj_close,adj_volume\n")
        fh.write("KA,2020-01-02,1,4,2,3,10,0,1,1,4,2,3,10\n")
        fh.write("KA,2020-01-03,1,6,1,5,10,0,1,1,6,1,5,10\r\n")
        fh.write("KB,2021-02-03,1,9,3,4,10,0,1,1,9,3,4,10\n")
        fh.write("KB,2021-02-30,1,9,3,4\n")
    return scratch


def test_interval_aggregate_command(spark, landed):
    assert main(["interval-aggregate", "1/1/2020", "12/31/2021", "max", "high", f"{landed}/in", f"{landed}/out",
                 "--quarantine", f"{landed}/bad"]) == 0
    assert read_all(f"{landed}/out") == ["KA\t6.0", "KB\t9.0"]
    assert spark.read.parquet(f"{landed}/bad").count() == 2
    with pytest.raises(Exception):
        main(["interval-aggregate", "1/1/2020", "12/31/2021", "max", "high", f"{landed}/in", f"{landed}/out"])


def test_yearly_fluctuation_command(spark, landed):
    assert main(["yearly-fluctuation", f"{landed}/in", f"{landed}/out", "--stage", f"{landed}/stage"]) == 0
    assert sorted(read_all(f"{landed}/out")) == ["2020\tKA 1.0 6.0 5.0", "2021\tKB 3.0 9.0 6.0"]


def test_word_count_command(spark, scratch):
    os.makedirs(f"{scratch}/t")
    with open(f"{scratch}/t/a.txt", "w") as fh:
        fh.write("The cat, the CAT.\nand a dog\n")
    assert main(["word-count", "2", "false", f"{scratch}/wc", f"{scratch}/t"]) == 0
    assert sorted(read_all(f"{scratch}/wc")) == ["cat\t2", "dog\t1"]
    with pytest.raises(SystemExit):
        main(["word-count", "2", "maybe", f"{scratch}/wc2", f"{scratch}/t"])


def test_word_count_command_takes_comma_separated_paths(scratch):
    for name, text in (("a", "red red"), ("b", "red blue")):
        with open(f"{scratch}/{name}.txt", "w") as fh:
            fh.write(text)
    assert main(["word-count", "1", "false", f"{scratch}/wc", f"{scratch}/a.txt,{scratch}/b.txt"]) == 0
    assert sorted(read_all(f"{scratch}/wc")) == ["blue\t1", "red\t3"]
