"""Jobs that have an independent SQL statement of their rule, for cross-checking in tests."""

from __future__ import annotations

from parkline.operators import attendance, closures, listings, maintenance, members, quality, rides
from parkline.plans import listings as listing_jobs
from parkline.plans import maintenance as maintenance_jobs
from parkline.plans import members as member_jobs
from parkline.plans import quality as quality_jobs
from parkline.plans import reports

SQL_CHECKED = {
    "attendance_report": (reports.attendance_report, attendance.ATTENDANCE_REPORT_SQL),
    "attendance_summary": (reports.attendance_summary, attendance.ATTENDANCE_SUMMARY_SQL),
    "daily_visitor_rollup": (reports.daily_visitor_rollup, attendance.DAILY_VISITOR_ROLLUP_SQL),
    "periodic_spikes": (reports.periodic_spikes, attendance.PERIODIC_SPIKES_SQL),
    "ride_run_rollup": (reports.ride_run_rollup, rides.RIDE_RUN_ROLLUP_SQL),
    "ride_popularity_report": (reports.ride_popularity_report, rides.RIDE_POPULARITY_SQL),
    "ride_totals": (reports.ride_totals, rides.RIDE_TOTALS_SQL),
    "ride_daily_log": (reports.ride_daily_log, rides.RIDE_DAILY_LOG_SQL),
    "retire_closed_rides": (reports.retire_closed_rides, rides.RETIRE_CLOSED_RIDES_SQL),
    "closure_impact_report": (reports.closure_impact_report, closures.CLOSURE_IMPACT_REPORT_SQL),
    "closure_impact_totals": (reports.closure_impact_totals, closures.CLOSURE_IMPACT_TOTALS_SQL),
    "closure_loss_by_type": (reports.closure_loss_by_type, closures.CLOSURE_LOSS_BY_TYPE_SQL),
    "demand_factors": (reports.demand_factors, closures.DEMAND_FACTORS_SQL),
    "daily_scorecard": (reports.daily_scorecard, closures.DAILY_SCORECARD_SQL),
    "ride_directory": (listing_jobs.ride_directory, listings.RIDE_DIRECTORY_SQL),
    "ride_summary": (listing_jobs.ride_summary, listings.RIDE_SUMMARY_SQL),
    "employee_directory": (listing_jobs.employee_directory, listings.EMPLOYEE_DIRECTORY_SQL),
    "employee_summary": (listing_jobs.employee_summary, listings.EMPLOYEE_SUMMARY_SQL),
    "location_directory": (listing_jobs.location_directory, listings.LOCATION_DIRECTORY_SQL),
    "location_summary": (listing_jobs.location_summary, listings.LOCATION_SUMMARY_SQL),
    "location_overview": (listing_jobs.location_overview, listings.LOCATION_OVERVIEW_SQL),
    "weather_log": (listing_jobs.weather_log, listings.WEATHER_LOG_SQL),
    "weather_summary": (listing_jobs.weather_summary, listings.WEATHER_SUMMARY_SQL),
    "facet_values": (listing_jobs.facet_values, listings.FACET_VALUES_SQL),
    "price_list": (listing_jobs.price_list, listings.PRICE_LIST_SQL),
    "role_scope": (listing_jobs.role_scope, listings.ROLE_SCOPE_SQL),
    "eligible_staff": (listing_jobs.eligible_staff, listings.ELIGIBLE_STAFF_SQL),
    "household_search": (member_jobs.household_search, members.HOUSEHOLD_SEARCH_SQL),
    "gate_member_search": (member_jobs.gate_member_search, members.GATE_MEMBER_SEARCH_SQL),
    "household_roster": (member_jobs.household_roster, members.HOUSEHOLD_ROSTER_SQL),
    "household_visit_history": (member_jobs.household_visit_history, members.HOUSEHOLD_VISIT_HISTORY_SQL),
    "member_activity": (member_jobs.member_activity, members.MEMBER_ACTIVITY_SQL),
    "member_directory": (member_jobs.member_directory, members.MEMBER_DIRECTORY_SQL),
    "member_summary": (member_jobs.member_summary, members.MEMBER_SUMMARY_SQL),
    "clean_contacts": (member_jobs.clean_contacts, members.CLEAN_CONTACTS_SQL),
    "masked_export": (member_jobs.masked_export, members.MASKED_EXPORT_SQL),
    "lookup_records": (member_jobs.lookup_records, members.LOOKUP_RECORDS_SQL),
    "renewal_quotes": (member_jobs.renewal_quotes, members.RENEWAL_QUOTES_SQL),
    "visit_detail_log": (member_jobs.visit_detail_log, members.VISIT_DETAIL_LOG_SQL),
    "active_weather_alerts": (member_jobs.active_weather_alerts, members.ACTIVE_WEATHER_ALERTS_SQL),
    "maintenance_report": (maintenance_jobs.maintenance_report, maintenance.MAINTENANCE_REPORT_SQL),
    "maintenance_kpis": (maintenance_jobs.maintenance_kpis, maintenance.MAINTENANCE_KPIS_SQL),
    "maintenance_by_type": (maintenance_jobs.maintenance_by_type, maintenance.MAINTENANCE_BY_TYPE_SQL),
    "maintenance_timeline": (maintenance_jobs.maintenance_timeline, maintenance.MAINTENANCE_TIMELINE_SQL),
    "maintenance_history": (maintenance_jobs.maintenance_history, maintenance.MAINTENANCE_HISTORY_SQL),
    "pending_reassignments": (maintenance_jobs.pending_reassignments, maintenance.PENDING_REASSIGNMENTS_SQL),
    "assign_work_orders": (maintenance_jobs.assign_work_orders, maintenance.ASSIGN_WORK_ORDERS_SQL),
    "check_constraints": (quality_jobs.check_constraints, quality.CHECK_CONSTRAINTS_SQL),
    "check_unique": (quality_jobs.check_unique, quality.CHECK_UNIQUE_SQL),
    "check_foreign_keys": (quality_jobs.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL),
    "check_business_rules": (quality_jobs.check_business_rules, quality.CHECK_BUSINESS_RULES_SQL),
    "ingest_visits": (quality_jobs.ingest_visits, quality.INGEST_VISITS_SQL),
    "load_typed_tables": (quality_jobs.load_typed_tables, quality.LOAD_TYPED_TABLES_SQL),
    "hourly_attendance": (reports.hourly_attendance, attendance.HOURLY_ATTENDANCE_SQL),
    "ride_downtime": (maintenance_jobs.ride_downtime, maintenance.RIDE_DOWNTIME_SQL),
    "attendance_counts": (reports.attendance_counts, attendance.ATTENDANCE_COUNTS_SQL),
    "top_rides_per_month": (reports.top_rides_per_month, rides.TOP_RIDES_PER_MONTH_SQL),
    "visit_log": (member_jobs.visit_log, members.VISIT_LOG_SQL),
    "ride_weather_factors": (reports.ride_weather_factors, closures.RIDE_WEATHER_FACTORS_SQL),
}
