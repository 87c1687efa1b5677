"""First touches and agreed calls of a lead, over rows made up for the test."""

from datetime import datetime

from deskflow.plans import crm_records
from tests.conftest import data_root

NEW = 1_710_064_800 - 3 * 3600  # 10:00 local time


def test_contacts_tasks_and_users(spark, tmp_path):
    root = data_root("odd")
    for run in (crm_records.run_contacts, crm_records.run_tasks_and_users):
        first, again = [run(spark, root, str(tmp_path / run.__name__)) for _ in range(2)]
        keys = [c for c in ("entity", "id") if c in first.columns]
        assert first.count() == first.select(*keys).distinct().count() == again.count() > 0
        assert first.exceptAll(again).count() == 0
    people = crm_records.run_contacts(spark, data_root("sf0.01"))
    assert people.where("language is not null and size(lead_ids) > 0").count() > 0
