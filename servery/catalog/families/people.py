"""Commands for customers and employees, which share one table and one id space."""

from pyspark.sql import DataFrame

from servery.catalog.families.base import (
    RowCommandFamily,
    event,
    row_ops,
    identity_mapping,
)
from servery.catalog.state import SnapshotCatalog
from servery.model.commands import (
    DUPLICATE,
    IN_USE,
    NO_PARENT,
    OK,
    UNKNOWN_JOB,
    WRONG_PERSON_TYPE,
)
from servery.model.dimensions import CUSTOMERS, EMPLOYEES
from servery.operators.hierarchy import roll_up_chains, resolve_root_values
from servery.operators.joins import union_all
from servery.operators.ordering import running_by_seq
from servery.sources.scratch import stage

CUSTOMER_FIELDS = identity_mapping(*CUSTOMERS.attributes)
# An employee's email, manager, social security number and salary are not published to the warehouse.
EMPLOYEE_FIELDS = identity_mapping(*EMPLOYEES.attributes) | {
    "original_job_id": "job_id"
}


class _People(RowCommandFamily):
    table = "persons"
    first_refusals = {
        DUPLICATE: "is_other_type AND action = 'INSERT'",
        WRONG_PERSON_TYPE: "is_other_type",
    }

    def consult(self, commands: DataFrame, catalog: SnapshotCatalog) -> DataFrame:
        return catalog.attach(
            commands,
            "persons",
            "pers_id",
            "true AS is_other_type",
            where=f"NOT ({self.owns})",
        )


class Customers(_People):
    """Customer commands. Deletes emit no event because historical sales in the warehouse reference the customer."""

    actions = row_ops("customer")
    owns = "ptype = 'C'"
    defaults = {"ptype": "'C'"}

    def events(self, accepted: DataFrame, catalog: SnapshotCatalog) -> DataFrame:
        content = event(CUSTOMERS, {"original_pers_id": "pers_id"}, CUSTOMER_FIELDS)
        return self.emit(accepted.filter("action <> 'DELETE'"), content)


class Employees(_People):
    """Employee commands. The job must exist, and employees with direct reports or phone numbers cannot be deleted."""

    actions = row_ops("employee")
    owns = "ptype = 'E'"
    defaults = {"ptype": "'E'", "warnings": "0"}
    refusals = {
        UNKNOWN_JOB: "action <> 'DELETE' AND job_title IS NULL",
        NO_PARENT: "action <> 'DELETE' AND manager_id IS NOT NULL AND manager_found IS NULL",
        IN_USE: "action = 'DELETE' AND uses > 0",
    }

    def consult(self, commands: DataFrame, catalog: SnapshotCatalog) -> DataFrame:
        references = {
            "persons": "nullif(manager_id, pers_id)",
            "phone_numbers": "pers_id",
        }
        commands = super().consult(
            catalog.count(commands, references, "pers_id", "uses"), catalog
        )
        commands = catalog.attach(commands, "jobs", "job_id", "job_title")
        return catalog.attach(
            commands,
            "persons",
            "pers_id",
            "true AS manager_found",
            on="manager_id",
            where="job_id IS NOT NULL",
        )

    def foresee(
        self,
        evaluated: DataFrame,
        assumed_timeline: DataFrame,
        catalog: SnapshotCatalog,
    ) -> DataFrame | None:
        """Propagate changed outcomes through the manager hierarchy in one pass: inserts down, deletes up."""
        propagated = _propagate_blocked_deletes(
            _resolve_manager_references(evaluated, assumed_timeline), assumed_timeline
        )
        return (
            None
            if propagated is evaluated
            else self.decide(propagated.drop("outcome"), catalog)
        )

    def events(self, accepted: DataFrame, catalog: SnapshotCatalog) -> DataFrame:
        return self.emit(
            accepted, event(EMPLOYEES, {"original_emp_id": "pers_id"}, EMPLOYEE_FIELDS)
        )


def _resolve_manager_references(
    evaluated: DataFrame, assumed_timeline: DataFrame
) -> DataFrame:
    """Recompute `manager_found` from the outcome of the manager's latest preceding insert.

    Applies only to commands whose manager lookup agrees with the assumed outcome of that insert.
    """
    outcome_expr = f"struct(seq, believed IS NOT NULL AS believed, outcome = '{OK}' AS accepted) AS fate"
    inserts = (
        evaluated.filter(f"action = 'INSERT' AND outcome IN ('{OK}', '{NO_PARENT}')")
        .join(
            assumed_timeline.selectExpr("since AS seq", "true AS believed"),
            "seq",
            "left",
        )
        .selectExpr("pers_id AS manager_id", "seq", outcome_expr)
    )
    with_manager = evaluated.filter("action <> 'DELETE' AND manager_id IS NOT NULL")
    manager_lookups = with_manager.selectExpr(
        "manager_id", "seq", "manager_found IS NOT NULL AS found"
    )
    combined = stage(union_all([manager_lookups, inserts]))
    with_latest_insert = running_by_seq(
        combined, ["manager_id"], "found IS NULL", manager=("last", "fate")
    )
    dependents = with_latest_insert.filter("found = manager.believed")
    edges = stage(
        dependents.selectExpr(
            "seq AS id", "manager.seq AS parent", "manager.accepted AS value", "found"
        )
    )
    if edges.filter("value <> found").isEmpty():
        return evaluated
    resolved = evaluated.join(
        resolve_root_values(edges).toDF("seq", "expected"), "seq", "left"
    )
    manager_found_expr = (
        "IF(expected IS NULL, manager_found, nullif(expected, false)) AS manager_found"
    )
    return resolved.selectExpr("* EXCEPT (manager_found, expected)", manager_found_expr)


def _propagate_blocked_deletes(
    evaluated: DataFrame, assumed_timeline: DataFrame
) -> DataFrame:
    """Propagate blocked deletes up the manager hierarchy by updating `uses`.

    A delete that was assumed to succeed but is blocked also blocks the next delete of that employee's manager.
    """
    deletes = evaluated.filter("action = 'DELETE'").selectExpr(
        "seq", f"bigint(outcome = '{IN_USE}') AS value"
    )
    assumed_deletes = assumed_timeline.selectExpr(
        "until AS seq", "pers_id", "manager_id"
    ).join(deletes, "seq")
    manager_deletes = assumed_deletes.selectExpr(
        "pers_id AS manager_id", "seq", "seq AS dismissal"
    )
    if (
        assumed_deletes.filter("value = 1")
        .join(manager_deletes, "manager_id", "left_semi")
        .isEmpty()
    ):
        return evaluated
    manager_lookups = assumed_deletes.selectExpr(
        "nullif(manager_id, pers_id) AS manager_id", "seq", "value"
    )
    combined = stage(union_all([manager_lookups, manager_deletes]))
    with_parent = running_by_seq(
        combined, ["manager_id"], descending=True, parent=("last", "dismissal")
    )
    blocked_counts = roll_up_chains(
        with_parent.filter("dismissal IS NULL").selectExpr(
            "seq AS id", "parent", "value"
        )
    )
    with_counts = evaluated.join(
        blocked_counts.selectExpr("id AS seq", "total AS staying"), "seq", "left"
    )
    return with_counts.selectExpr(
        "* EXCEPT (uses, staying)", "greatest(uses, staying) AS uses"
    )
