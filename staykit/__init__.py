"""staykit: lodging and reservation analytics as PySpark DataFrame functions.

The package loads and validates hotel master data, guests, bookings and
payments; keeps the booking status audit trail in batch or as a stream;
derives room inventory, seasonal rates and payment schedules; detects double
bookings and unreconciled payments; and reports occupancy, ADR, RevPAR,
cancellations by lead time and guest lifetime value with exact decimals.
"""

__version__ = "0.1.0"
