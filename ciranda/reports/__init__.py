"""Operational reports. Each takes a session and a source, and returns a DataFrame.

Sorted reports use a record key as the final tiebreaker. This makes the order deterministic and lets
Spark split a skewed sort value across several tasks.
"""

from ciranda.reports import alerts, attendance, classes, staff, students

REPORTS = (
    students.student_directory,
    students.students_by_sex,
    students.students_by_age,
    students.student_guardians,
    students.multi_student_guardians,
    students.family_links,
    students.student_profile,
    classes.active_classes,
    classes.class_occupancy,
    classes.centre_headcount,
    classes.class_roster,
    classes.student_teachers,
    classes.enrolments_by_status,
    classes.students_in_large_classes,
    classes.race_distribution,
    attendance.attendance_history,
    attendance.justified_absences,
    attendance.attendance_rate,
    attendance.attendance_ranking,
    attendance.students_with_absence,
    attendance.absence_outliers,
    attendance.absences_by_class,
    staff.staff_roles,
    staff.staff_above_salary,
    staff.staff_by_salary,
    staff.staff_above_role_mean,
    staff.staff_paid_in_month,
    staff.staff_cost,
    staff.teacher_classes,
    alerts.severe_open_alerts,
    alerts.alert_worklist,
)
