"""Column expressions shared by the reports."""

from carelake.functions import columns
