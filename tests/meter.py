"""Count the records read and written by tasks using the Spark event log."""

import json


class SparkEventLogger:
    """Write the session's event log to a directory until closed."""

    def __init__(self, spark, log_dir):
        self._context = spark.sparkContext._jsc.sc()
        jvm = spark._jvm
        conf = self._context.getConf()
        for option in ("compress", "rolling.enabled"):
            conf.set(f"spark.eventLog.{option}", "false")
        self._listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
        )
        self._listener.start()
        self._context.addSparkListener(self._listener)
        self._log = (log_dir / "events.inprogress").open()

    def ended_tasks(self):
        """Return the task-end events logged since the last call."""
        self._context.listenerBus().waitUntilEmpty()
        return [
            json.loads(line)
            for line in self._log
            if "SparkListenerTaskEnd" in line[:40]
        ]

    def take(self):
        """Return the counts of records read and written since the last call."""
        task_metrics = [event.get("Task Metrics") for event in self.ended_tasks()]
        return (
            sum(
                metrics["Input Metrics"]["Records Read"]
                for metrics in task_metrics
                if metrics
            ),
            sum(
                metrics["Output Metrics"]["Records Written"]
                for metrics in task_metrics
                if metrics
            ),
        )

    def close(self):
        self._context.removeSparkListener(self._listener)
        self._listener.stop()
        self._log.close()
