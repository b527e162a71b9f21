"""Shuffle settings that follow the input's size."""

from __future__ import annotations

from cadenza.session import fit_shuffles

NUMBER = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
PART_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_shuffles_of_larger_inputs_have_more_parts(spark):
    session = spark.newSession()
    session.conf.unset(PART_SIZE)
    fit_shuffles(session, 1 << 20)
    assert session.conf.get(NUMBER, None) is None
    fit_shuffles(session, 4 << 30)
    assert session.conf.get(NUMBER) == "1024"
    fit_shuffles(session, 1 << 20)
    assert session.conf.get(NUMBER) == "1024"


def test_given_sizes_stay(spark):
    session = spark.newSession()
    session.conf.set(PART_SIZE, "8m")
    fit_shuffles(session, 4 << 30)
    assert session.conf.get(PART_SIZE) == "8m"
