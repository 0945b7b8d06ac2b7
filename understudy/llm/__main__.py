from understudy.llm.cli import main

main()
