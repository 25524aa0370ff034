SELECT * FROM {{responses_with_queue_stage}} WHERE is_test_driver
