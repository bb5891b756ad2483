"""Reports for one branch or a search text: the same figures as that part of the whole report."""

from __future__ import annotations

import pytest

from classpulse.plans import diary, renewal
from classpulse.plans.quality import quality_by_class

BRANCH = "Hillcrest"


@pytest.mark.parametrize("report", [
    diary.diary_by_branch, diary.diary_by_teacher,
    renewal.renewal_by_branch, renewal.renewal_detail])
def test_one_branch(spark, sf001, report):
    def texts(rows):
        return sorted(str(r) for r in rows.collect())

    whole = report(spark, sf001)
    expected = texts(whole.where(whole.branch == BRANCH))
    assert texts(report(spark, sf001, branch=BRANCH)) == expected and expected


def test_search(spark, sf001):
    names = [r.class_name for r in quality_by_class(spark, sf001).collect()]
    part = names[0][:4].lower()
    found = [r.class_name for r in quality_by_class(spark, sf001, q=part).collect()]
    assert sorted(found) == sorted(n for n in names if part in n.lower()) and len(found) < len(names)
    assert quality_by_class(spark, sf001, q=" ").count() == len(names)
