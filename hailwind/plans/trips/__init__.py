"""Taxi trips: profiles, measures, revenue reports and models."""
