"""Explicit read schemas of the source tables and the canonical frames."""

from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, ShortType,
                               StringType, StructField, StructType, TimestampType)


def _struct(spec: str) -> StructType:
    types = {"timestamp": TimestampType(), "string": StringType(), "boolean": BooleanType(),
             "bigint": LongType(), "int": IntegerType(), "double": DoubleType(),
             "smallint": ShortType()}
    fields = []
    for part in spec.split(","):
        name, typ = part.split()
        fields.append(StructField(name, types[typ], True))
    return StructType(fields)


NATIVE = _struct(
    "TimeGenerated timestamp, ServerName string, LogicalServerName_s string, "
    "DatabaseName string, ServerPrincipalName string, DatabasePrincipalName string, "
    "ClientIp string, ApplicationName string, ActionName string, ObjectName string, "
    "SchemaName string, Statement string, Succeeded boolean, AffectedRows bigint")

EVENT_LOG = _struct(
    "TimeGenerated timestamp, Computer string, Source string, EventID int, "
    "RenderedDescription string")

HISTORY = _struct(
    "TimeGenerated timestamp, EventTime_t timestamp, SourceType_s string, "
    "ServerName_s string, DatabaseName_s string, UserName_s string, ClientIp_s string, "
    "ApplicationName_s string, Action_s string, ObjectName_s string, SchemaName_s string, "
    "Statement_s string, RiskCategory_s string, DetectionName_s string, "
    "BehaviorExplanation_s string, IsPrivilegedUser_b boolean, IsSensitiveObject_b boolean, "
    "IsAfterHours_b boolean, AnomalyScore_d double")

UPLOADS = _struct("batch_id bigint, PostedAt timestamp, LogType string, Body string")

BEHAVIOR = _struct(
    "TimeGenerated timestamp, UserPrincipalName string, InvestigationPriority int, "
    "ActivityType string")

SECURITY_ALERTS = _struct(
    "SystemAlertId string, TimeGenerated timestamp, AlertName string, AlertSeverity string, "
    "Entities string")

ACCESS_PROFILES = _struct(
    "ProfileId bigint, UserName string, RoleName string, NormalWorkingHoursStart smallint, "
    "NormalWorkingHoursEnd smallint, ExpectedSchemas string, IsPrivileged boolean")

SENSITIVE_CATALOG = _struct(
    "CatalogId bigint, ObjectName string, SchemaName string, SensitivityLevel string")

AUDIT = _struct(
    "SourceType string, EventTime timestamp, ServerName string, DatabaseName string, "
    "UserName string, ClientIp string, ApplicationName string, Action string, "
    "ObjectName string, SchemaName string, Statement string, RawRecord string, "
    "Succeeded boolean, AffectedRows bigint")

AUDIT_COLUMNS = [f.name for f in AUDIT.fields]

FLAGS = ["IsPrivilegedUser", "IsSensitiveObject", "IsAfterHours", "IsNewObjectForUser",
         "IsOutsideExpectedRole", "IsHighRiskStatement"]

UNIFIED_COLUMNS = [
    "SourceType", "EventTime", "ServerName", "DatabaseName", "UserName", "ClientIp",
    "ApplicationName", "Action", "ObjectName", "SchemaName", "Statement", "RiskCategory",
    "DetectionName", *FLAGS, "AnomalyScore", "BehaviorExplanation", "RawRecord"]

_UNIFIED_TYPES = {"EventTime": "timestamp", "AnomalyScore": "int", **dict.fromkeys(FLAGS, "boolean")}
UNIFIED = _struct(", ".join(f"{c} {_UNIFIED_TYPES.get(c, 'string')}" for c in UNIFIED_COLUMNS))

STORED_COLUMNS = [
    "EventTime", "SourceType", "ServerName", "DatabaseName", "UserName", "ClientIp",
    "ApplicationName", "Action", "ObjectName", "SchemaName", "Statement", "RiskCategory",
    "DetectionName", "IsPrivilegedUser", "IsSensitiveObject", "IsAfterHours", "AnomalyScore",
    "BehaviorExplanation"]

FINDING = _struct(
    "EventTime timestamp, UserName string, DatabaseName string, ObjectName string, "
    "Statement string, DetectionName string, RiskCategory string, AnomalyScore int, "
    "Reason string, RecommendedAction string")

FINDING_COLUMNS = [f.name for f in FINDING.fields]

HISTORY_RECORD_FIELDS = [
    "EventTime", "SourceType", "ServerName", "DatabaseName", "UserName", "ClientIp",
    "ApplicationName", "Action", "ObjectName", "SchemaName", "Statement", "RiskCategory",
    "DetectionName", "BehaviorExplanation", "IsPrivilegedUser", "IsSensitiveObject",
    "IsAfterHours", "AnomalyScore"]

HISTORY_TEXT_FIELDS = [
    "SourceType", "ServerName", "DatabaseName", "UserName", "ClientIp", "ApplicationName",
    "Action", "ObjectName", "SchemaName", "Statement", "RiskCategory", "DetectionName",
    "BehaviorExplanation"]

HISTORY_BOOL_FIELDS = ["IsPrivilegedUser", "IsSensitiveObject", "IsAfterHours"]
