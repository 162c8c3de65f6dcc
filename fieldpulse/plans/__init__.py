"""Jobs over a folder of landed tables.

Every job takes ``(spark, tables_dir, ...)``, reads the tables it needs from that folder,
runs operators and returns a DataFrame. End-to-end runs also write their tables to a
new folder under the session's shared folder (or a caller-given ``output_dir``) and
return the main table read back from what they wrote.
"""
