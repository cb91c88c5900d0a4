"""Read column names from Parquet footers without running a Spark schema inference job."""

from __future__ import annotations

from pyspark.sql import DataFrame


def read_footer_columns(df: DataFrame) -> list[str]:
    """Return the column names of the first Parquet input file, or an empty list if there is none.

    Like Spark's schema inference, this reads a single file, but it excludes partition columns.
    """
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if not len(files):
        return []
    path_cls, input_file_cls, reader_cls = (
        getattr(spark._jvm, class_name)
        for class_name in (
            "org.apache.hadoop.fs.Path",
            "org.apache.parquet.hadoop.util.HadoopInputFile",
            "org.apache.parquet.hadoop.ParquetFileReader",
        )
    )
    first_path = path_cls(getattr(spark._jvm, "java.net.URI")(files[0]))
    reader = reader_cls.open(
        input_file_cls.fromPath(first_path, spark._jsc.hadoopConfiguration())
    )
    try:
        schema = reader.getFileMetaData().getSchema()
        return [schema.getFieldName(i) for i in range(schema.getFieldCount())]
    finally:
        reader.close()
