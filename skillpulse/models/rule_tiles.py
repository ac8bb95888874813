"""Summing the confidences of rules within one task."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# The code travels with the tasks, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Scores that agree in this many decimals are tied.
SCORE_DECIMALS = 9


def score_top_candidates(known: pa.Table, rules: pa.Table, count: int) -> pa.Table:
    """Each job's best `count` new skills by these rules, with their summed `confidence`.

    Ties go to the skills popular enough to fill up the job's list, by `position`, and then by `lot`.
    Wide jobs later add the same to all of a set of twins, so each set keeps a best `count` of its own.
    """
    partners = (
        rules.group_by(["lot", "partner", "position", "twin"], use_threads=False)
        .aggregate([])
        .sort_by("lot")
    )
    positions = partners["position"].to_numpy()
    twins = (
        pc.index_in(partners["twin"], partners["twin"].drop_null())
        .fill_null(-1)
        .to_numpy()
    )
    code_of = {
        partner: code for code, partner in enumerate(partners["partner"].to_pylist())
    }
    coded = rules.append_column(
        "code", pc.index_in(rules["partner"], partners["partner"]).cast(pa.int64())
    )
    lists = coded.group_by("skill", use_threads=False).aggregate(
        [("code", "list"), ("confidence", "list")]
    )
    rules_of = {
        skill.as_py(): (codes.values.to_numpy(), confidences.values.to_numpy())
        for skill, codes, confidences in zip(
            lists["skill"], lists["code_list"], lists["confidence_list"]
        )
    }

    jobs = (
        known.sort_by("skill")
        .group_by("job_id", use_threads=False)
        .aggregate([("skill", "list")])
    )
    owners, winners, sums = [], [], []
    for job, skills in enumerate(jobs["skill_list"].to_pylist()):
        scores = np.zeros(len(partners))
        for skill in skills:
            if skill in rules_of:
                np.add.at(scores, *rules_of[skill])
        scores[[code_of[skill] for skill in skills if skill in code_of]] = 0
        found = np.flatnonzero(scores > 0)
        if len(found) > count:
            rounded = scores[found].round(SCORE_DECIMALS)
            found = found[
                (rounded >= np.partition(rounded, -count)[-count]) | (twins[found] >= 0)
            ]
        popularity = np.minimum(positions[found], len(skills) + count + 1)
        found = found[
            np.lexsort(
                (found, popularity, -scores[found].round(SCORE_DECIMALS), twins[found])
            )
        ]
        found = found[
            np.arange(len(found)) - np.searchsorted(twins[found], twins[found]) < count
        ]
        owners += [job] * len(found)
        winners += found.tolist()
        sums += scores[found].tolist()
    return pa.table(
        {
            "job_id": jobs["job_id"].take(pa.array(owners, pa.int64())),
            "skill": partners["partner"].take(pa.array(winners, pa.int64())),
            "confidence": pa.array(sums, pa.float64()),
        }
    )
