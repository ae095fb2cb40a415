"""Rental operations reporting on Spark.

Weekly and monthly statistics for a vehicle-rental business (bookings,
fleet, payment channels, reserved and available time) and a normalised
issue-tracker status report, written as lazy DataFrame plans over the
source tables so that Catalyst and AQE plan them for the cluster.
"""

from rentalytics.config import ReportConfig

__all__ = ["ReportConfig"]
