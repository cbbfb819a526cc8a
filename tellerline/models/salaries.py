"""Estimate expected salaries from position, department and tenure."""

from datetime import datetime

from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerline.functions.dates import timestamp_literal
from tellerline.models.fitting import fit_until_converged

_SECONDS_PER_YEAR = 365.25 * 24 * 3600


def salary_benchmark(employees: DataFrame, as_of: datetime) -> DataFrame:
    """Compare each positive salary with the prediction from a least-squares fit of log salary.

    The model has one fixed effect per position, one per department id (including null) and a slope
    on years of service. The coefficients are not unique, but the fitted values are.
    """
    tenure_years = (timestamp_literal(as_of) - F.col("start_date")).cast(
        "bigint"
    ) / _SECONDS_PER_YEAR
    salaries = employees.filter("salary > 0").select(
        "employee_id",
        "salary",
        F.ln("salary").alias("label"),
        tenure_years.alias("years"),
        F.array(
            F.concat_ws("=", F.lit("position"), "position"),
            F.concat_ws("=", F.lit("department"), "department_id"),
        ).alias("levels"),
    )
    if salaries.isEmpty():
        predictions = salaries.withColumn("prediction", F.col("label"))
    else:
        encoder = CountVectorizer(
            inputCol="levels", outputCol="indicators", vocabSize=2**31 - 1
        )
        assembler = VectorAssembler(
            inputCols=["indicators", "years"], outputCol="features"
        )
        training_data = assembler.transform(encoder.fit(salaries).transform(salaries))
        model = fit_until_converged(
            LinearRegression(maxIter=2_000, tol=1e-14), training_data
        )
        predictions = model.transform(training_data)

    expected_salary = F.exp("prediction")
    return predictions.select(
        "employee_id",
        "salary",
        expected_salary.alias("expected_salary"),
        (F.col("salary") / expected_salary).alias("pay_ratio"),
    )
