"""The command line runs the generate, predict, score and report cycle."""

from __future__ import annotations

import os
import tempfile

from shelfcast.__main__ import main


def test_generate_predict_score_report(spark, capsys):
    root = tempfile.mkdtemp(prefix="cli-")
    sales = os.path.join(root, "sales")
    assert main(["generate", "2020-01-01", "120", "--shops", "2", "--items", "2", "--seed", "3", sales]) == 0
    assert main(["predict", sales]) == 0
    truth = os.path.join(root, "sales_true")
    assert main(["generate", "2020-04-30", "56", "--shops", "2", "--items", "2", "--params", sales + "_params", truth]) == 0
    capsys.readouterr()
    assert main(["score", sales + "_prediction", truth, "--last-train-date", "2020-04-29"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert lines[-2] == "-" * 46 and lines[-1].startswith(" " * 18 + "mean:")
    assert all(line.startswith("shop ") for line in lines[:-2])
    assert main(["report", sales, "--shop", "0", "--file", os.path.join(root, "report")]) == 0
    out = capsys.readouterr().out
    assert out.startswith("shop: 0 item: 0   sales prediction for next 4 weeks:\n")
    assert "shop: 1 " not in out
    saved = "".join(open(os.path.join(root, "report", f)).read() for f in sorted(os.listdir(os.path.join(root, "report"))) if f.startswith("part-"))
    assert saved == out
