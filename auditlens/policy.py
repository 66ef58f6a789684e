"""Detection policy: the account, object and keyword lists the rules use.

The lists look alike but differ from rule to rule on purpose; each rule reads
its own field so a site can tune one rule without touching the others.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

# The usual evaluation instant of the test estate: 2026-12-01 00:00 UTC.
DEFAULT_AS_OF = datetime(2026, 12, 1, 0, 0, tzinfo=timezone.utc)

SCD = "SensitiveCustomerData"


@dataclass(frozen=True)
class Policy:
    # Privileged accounts; priv3 adds the break-glass account.
    priv2: tuple[str, ...] = ("dba_user", "privileged_admin")
    priv3: tuple[str, ...] = ("dba_user", "privileged_admin", "breakglass_admin")
    break_glass: str = "breakglass_admin"
    normal_user: str = "normal_user"
    fraud_analyst: str = "fraud_analyst"
    payments_analyst: str = "payments_analyst"
    # Standard (non-privileged) application and staff accounts.
    standard: tuple[str, ...] = ("normal_user", "reporting_user", "app_user")

    # Sensitive object lists, named by size and use.
    scd: str = SCD
    sens4n: tuple[str, ...] = (SCD, "FraudSignals", "WireTransfers", "CustomerRiskScores")
    sens4p: tuple[str, ...] = (SCD, "FraudSignals", "WireTransfers", "SanctionsScreening")
    sens5: tuple[str, ...] = (SCD, "FraudSignals", "WireTransfers", "CustomerRiskScores",
                              "SanctionsScreening")
    sens7: tuple[str, ...] = (SCD, "FraudSignals", "WireTransfers", "CustomerRiskScores",
                              "SanctionsScreening", "EmployeeAccessProfiles", "AccessRequests")
    sens8: tuple[str, ...] = (SCD, "FraudSignals", "WireTransfers", "SanctionsScreening",
                              "CustomerRiskScores", "PaymentInstructions", "AccessRequests",
                              "EmployeeAccessProfiles")
    # Money-movement tables.
    money: tuple[str, ...] = ("Transactions", "PaymentInstructions", "WireTransfers")
    # Protected columns of the sensitive customer table.
    fields: tuple[str, ...] = ("SalaryBand", "CreditScore", "InternalRiskComment")
    vip_flag: str = "VIPFlag"
    national_id: str = "NationalIdentifier"

    # Expected schema per role-scoped account.
    scope5: tuple[tuple[str, str], ...] = (
        ("payments_analyst", "payments"), ("fraud_analyst", "risk"),
        ("reporting_user", "core"), ("normal_user", "core"), ("app_user", "payments"))
    # The analysts' scopes used by the duty-breach hunt (matched case-sensitively).
    scope3: tuple[tuple[str, str], ...] = (
        ("payments_analyst", "payments"), ("fraud_analyst", "risk"),
        ("reporting_user", "core"))
    # Expected working hours per account: (user, start hour, end hour exclusive).
    hours: tuple[tuple[str, int, int], ...] = (
        ("normal_user", 8, 17), ("app_user", 0, 23), ("reporting_user", 8, 18),
        ("payments_analyst", 8, 18), ("fraud_analyst", 8, 18), ("dba_user", 8, 18),
        ("privileged_admin", 8, 18), ("suspicious_user", 9, 17), ("breakglass_admin", 0, 23))
    # Forbidden (user, term, label) pairs of the cross-domain rule.
    forbidden: tuple[tuple[str, str, str], ...] = (
        ("payments_analyst", "SanctionsScreening", "payments analyst -> sanctions"),
        ("payments_analyst", "FraudSignals", "payments analyst -> fraud"),
        ("fraud_analyst", "EmployeeAccessProfiles", "fraud analyst -> HR"),
        ("fraud_analyst", "SalaryBand", "fraud analyst -> salary"),
        ("normal_user", "AccessRequests", "normal user -> admin"),
        ("normal_user", "SensitiveCustomerData", "normal user -> sensitive"))

    # Night: UTC hour before night_end or from night_start on.
    night_end: int = 6
    night_start: int = 18

    # Keyword lists, matched as whole keywords in any case.
    kw_flag: tuple[str, ...] = ("DROP", "DELETE", "TRUNCATE", "GRANT", "REVOKE", "DENY",
                                "ALTER ROLE", "ADD MEMBER", "ALTER TABLE", "CREATE USER",
                                "DROP USER", "ALTER AUTHORIZATION")
    kw_rule: tuple[str, ...] = ("DROP", "TRUNCATE", "ALTER TABLE", "GRANT", "REVOKE", "DENY",
                                "ALTER ROLE", "ADD MEMBER", "ALTER AUTHORIZATION",
                                "CREATE USER", "DROP USER")
    kw_alert: tuple[str, ...] = ("DROP", "TRUNCATE", "ALTER TABLE", "GRANT", "REVOKE",
                                 "ALTER ROLE", "ADD MEMBER", "ALTER AUTHORIZATION")
    kw_broad: tuple[str, ...] = ("DELETE", "ALTER", "DROP", "GRANT", "REVOKE", "DENY",
                                 "CREATE USER", "ALTER ROLE")
    kw_evid: tuple[str, ...] = ("DELETE", "DROP", "GRANT", "REVOKE", "ALTER ROLE",
                                "ADD MEMBER", "ALTER TABLE")
    kw_triage: tuple[str, ...] = ("DELETE", "GRANT", "ALTER ROLE", "ADD MEMBER")
    kw_esc: tuple[str, ...] = ("GRANT", "ALTER ROLE", "ADD MEMBER", "sp_addrolemember")
    kw_ddl: tuple[str, ...] = ("ALTER TABLE", "DROP TABLE", "CREATE USER", "DROP USER",
                               "ALTER AUTHORIZATION", "CREATE LOGIN", "DROP LOGIN")
    kw_dml: tuple[str, ...] = ("DELETE", "UPDATE", "INSERT")
    # Ladder A keyword groups of the unified view.
    kw_permission: tuple[str, ...] = ("GRANT", "REVOKE", "ALTER ROLE", "ADD MEMBER",
                                      "sp_addrolemember")
    kw_schema: tuple[str, ...] = ("DROP", "CREATE", "ALTER TABLE", "ALTER AUTHORIZATION")
    # Action phrases.
    act_permission: tuple[str, ...] = ("PERMISSION CHANGE", "ROLE MEMBER CHANGE")
    act_escalation: tuple[str, ...] = ("ADD MEMBER", "DATABASE ROLE MEMBER CHANGE",
                                       "SERVER ROLE MEMBER CHANGE", "PERMISSION CHANGE")
    act_schema: str = "SCHEMA OBJECT CHANGE"

    # Unified score weights.
    w_privileged: int = 20
    w_sensitive: int = 30
    w_after_hours: int = 20
    w_high_risk: int = 40
    w_out_of_role: int = 30
    w_first_time: int = 25
    w_break_glass: int = 50

    # Baseline joins broadcast their distinct side only below this many rows.
    broadcast_max_rows: int = 2_000_000


DEFAULT_POLICY = Policy()
