"""The sales and passenger layers, marts and reports, composed from operators."""
