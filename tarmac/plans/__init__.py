"""The airline bookings mart, composed from the library's operators."""
