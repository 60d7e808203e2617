"""Readers for the stored raw inputs: schedule archives, listing pages, weather responses, ridership."""
