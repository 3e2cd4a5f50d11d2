"""wardline: hospital-operations analytics and change jobs on Spark.

Reports (census, beds, appointments, workload, billing, pharmacy, labs) are
DataFrame plans over the exported hospital tables; change requests
(registrations, bookings, admissions, discharges, invoices, ...) are applied as
set-based jobs that return accepted rows and a reason for every rejected one.
"""

__version__ = "0.1.0"
