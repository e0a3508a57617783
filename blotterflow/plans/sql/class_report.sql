-- uses: saved_model_report
SELECT * FROM saved_model_report
