"""Looking into physical plans."""

import re


def get_plan_nodes(table):
    """The steps of a DataFrame's plan, each as its name and details."""
    explain = table.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(table._jdf.queryExecution(), "formatted")
    return re.findall(r"^\(\d+\) (\w+)(.*?)\n\n", plan, re.M | re.S)


def get_node_details(steps, name):
    """The details of all steps of one kind."""
    return [text for step, text in steps if step == name]
