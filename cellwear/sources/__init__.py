"""Readers and writers for Parquet tables, directory trees and test-bench workbooks."""
